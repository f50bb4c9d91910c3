"""Reference SQL kept beside the jobs, for checking them against DuckDB."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``tabsift/plans/<name>.sql``."""
    return resources.files("tabsift.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
