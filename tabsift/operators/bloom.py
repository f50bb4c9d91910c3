"""Bloom filters stored as tables of 64-bit words.

A filter of ``m`` bits sets bit ``h(e) mod m`` (non-negative remainder) for
each element ``e``, with a single hash ``h``: Spark's ``xxhash64`` (XXH64 of
the element's UTF-8 bytes, seed 42). It is stored like a bitmap, as
``(num_bits, word_idx, word)`` rows for the non-zero words.

Membership is a join of each probe's word index with the filter. A filter
holds at most ``m / 64`` words whatever the data, so that bound decides
whether the filter is broadcast; beyond it the probe is a shuffle join.
With ``n`` distinct elements the false-positive rate is about
``1 - exp(-n / m)``; there are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.bits import single_bit

#: Filter size used for leaked-digest lists: 20 MiB of bits.
BREACH_FILTER_BITS = 167_772_160

#: Largest filter (in words) that is broadcast to probes: 64 MiB of words.
BROADCAST_WORDS = 4_194_304

FILTER_COLS = ["num_bits", "word_idx", "word"]


def bit_of(element: Column, num_bits: int) -> Column:
    """Filter bit of an element (NULL for a NULL element)."""
    return F.when(element.isNotNull(), F.pmod(F.xxhash64(element), F.lit(num_bits).cast("long")))


def build(df: DataFrame, element: Column, num_bits: int, keys: list[str] | None = None) -> DataFrame:
    """Filter of the non-NULL elements; with ``keys``, one filter per key."""
    keys = keys or []
    bits = df.select(*keys, bit_of(element, num_bits).alias("bit")).where(F.col("bit").isNotNull())
    words = bits.select(*keys, F.shiftright("bit", 6).alias("word_idx"), single_bit(F.col("bit").bitwiseAND(63)).alias("b"))
    agg = words.groupBy(*keys, "word_idx").agg(F.bit_or("b").alias("word"))
    return agg.select(*keys, F.lit(num_bits).cast("long").alias("num_bits"), "word_idx", "word")


def merge(filters: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """OR of several filters (rows of any number of keyed filters) into one.

    Raises ``ValueError`` if the filters do not all have the same number of
    bits; a merged filter is only meaningful for equal sizes.
    """
    sizes = [r[0] for r in filters.select("num_bits").distinct().limit(2).collect()]
    if len(sizes) > 1:
        raise ValueError(f"cannot merge Bloom filters of different sizes: {sorted(sizes)}")
    return filters.groupBy("num_bits", "word_idx").agg(F.bit_or("word").alias("word")).select(*FILTER_COLS)


def _filter_side(filt: DataFrame, num_bits: int) -> DataFrame:
    words = filt.select("word_idx", F.col("word").alias("_fword"))
    return F.broadcast(words) if num_bits // 64 + 1 <= BROADCAST_WORDS else words


def probe(df: DataFrame, element: Column, filt: DataFrame, num_bits: int, out: str = "might_contain") -> DataFrame:
    """Add ``out``: whether the element's bit is set (NULL for a NULL element)."""
    tagged = df.withColumn("_bit", bit_of(element, num_bits)).withColumn("word_idx", F.shiftright("_bit", 6))
    joined = tagged.join(_filter_side(filt, num_bits), "word_idx", "left")
    hit = F.coalesce(F.bit_get(F.col("_fword"), F.col("_bit").bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return joined.withColumn(out, F.when(F.col("_bit").isNotNull(), hit)).drop("_bit", "word_idx", "_fword")


def first_seen(df: DataFrame, element: Column, order: list[str], num_bits: int,
               prior: DataFrame | None = None, out: str = "is_new") -> DataFrame:
    """Test-and-set in ``order``: true for the first row to reach a clear bit.

    Rows whose bit an earlier row (or the ``prior`` filter) already set are
    not new, so a row colliding with an earlier different element counts as
    seen. The earliest row of each bit comes from a ``min`` aggregation,
    combined map-side, so a bit shared by a third of all rows is never
    gathered in one task.
    """
    pos = F.struct(*[F.col(c) for c in order])
    tagged = df.withColumn("_bit", bit_of(element, num_bits)).withColumn("_pos", pos)
    first = tagged.where(F.col("_bit").isNotNull()).groupBy("_bit").agg(F.min("_pos").alias("_first"))
    joined = tagged.join(first, "_bit", "left")
    is_new = F.col("_pos") == F.col("_first")
    if prior is not None:
        joined = joined.withColumn("word_idx", F.shiftright("_bit", 6)).join(
            _filter_side(prior, num_bits), "word_idx", "left")
        already = F.coalesce(F.bit_get(F.col("_fword"), F.col("_bit").bitwiseAND(63).cast("int")) == 1, F.lit(False))
        is_new = is_new & ~already
    out_df = joined.withColumn(out, F.when(F.col("_bit").isNotNull(), is_new))
    return out_df.drop("_bit", "_pos", "_first", "word_idx", "_fword")


def expected_fp_rate(n_elements: Column, num_bits: int) -> Column:
    """Predicted false-positive rate ``1 - exp(-n / m)``."""
    return F.lit(1.0) - F.exp(-n_elements.cast("double") / F.lit(float(num_bits)))
