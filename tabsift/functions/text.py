"""Text forms and hashing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Text that stands for a missing value when NULLs take part as a value.
NULL_TEXT = "null"


def text_form(col: Column, dtype=None, nulls: str = "literal") -> Column:
    """The text a value is compared by.

    Strings stay as they are; other types use Spark's cast to string, which is
    one-to-one for integers (plain decimal digits), doubles and timestamps.
    With ``nulls='literal'`` a NULL becomes the text ``'null'`` and so equals
    that text; with ``nulls='ignore'`` it stays NULL and is dropped later.
    """
    value = col if isinstance(dtype, StringType) else col.cast("string")
    if nulls == "literal":
        return F.coalesce(value, F.lit(NULL_TEXT))
    if nulls == "ignore":
        return value
    raise ValueError(f"nulls must be 'literal' or 'ignore', not {nulls!r}")


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(col, 256)


def normalized_digest(col: Column) -> Column:
    """A hex digest trimmed of white space and lower-cased; NULL unless 64 hex digits."""
    cleaned = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(cleaned.rlike("^[0-9a-f]{64}$"), cleaned)
