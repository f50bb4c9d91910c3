"""Plan checks: jobs stay in the JVM, never funnel rows into one partition, and
give the same result at any shuffle partition count."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from conftest import rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabsift.plans import breaches, credentials, csv_profiling, profiling, segments, transfers

JOBS = [
    profiling.order_table_inds,
    csv_profiling.csv_folder_inds,
    csv_profiling.csv_fk_candidates,
    segments.segment_bitmaps,
    segments.seek_nearest_bits,
    segments.changed_segment_bitmaps,
    segments.segment_overlap_counts,
    breaches.probe_records_against_breaches,
    breaches.first_seen_digests,
    transfers.reassemble_payload_chunks,
    transfers.chunk_documents_text,
    credentials.parse_dump_records,
    credentials.shared_digest_groups,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    assert "== Physical Plan ==" in plan
    for node in PYTHON_NODES:
        assert node not in plan, node
    assert not gathered_windows(plan)


def gathered_windows(plan: str) -> list[str]:
    """Window nodes that read all rows in one partition (a global aggregate's last step may do so)."""
    lines = [re.sub(r"^[\s:+*()\d-]*", "", x) for x in plan.splitlines()]
    below = lambda i: next((x for x in lines[i + 1 :] if not x.startswith(("Sort", "Project", "Window"))), "")
    return [x for i, x in enumerate(lines) if x.startswith("Window") and "SinglePartition" in below(i)]


def test_a_window_over_all_rows_is_noticed(spark):
    numbered = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert gathered_windows(physical_plan(numbered))


@pytest.mark.parametrize("job", [profiling.order_table_inds, segments.seek_nearest_bits,
                                 segments.changed_segment_bitmaps, csv_profiling.csv_folder_inds],
                         ids=lambda j: j.__name__)
def test_same_result_at_any_partition_count(spark, small_dir, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows(job(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
