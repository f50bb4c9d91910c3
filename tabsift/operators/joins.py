"""Joins whose small side is broadcast only after its size is checked."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bytes of values that a side may have to be broadcast.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its values take at most ``max_bytes``.

    The size is summed where the rows are, so checking costs one pass over the
    small side and moves one number per task; it spares the large side a shuffle
    that adaptive execution would only avoid after the shuffle has been written.
    Above the limit the join stays a shuffle join.
    """
    row = reduce(add, (F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 16 for c in df.columns))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
