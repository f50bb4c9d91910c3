"""Nearest-point lookups (as-of joins) without a window over a whole key.

``next_point`` finds, for every query position, the first point of the same
key at or after it. A window ordered over all points of a key would put a key
holding a third of the data into one task, so the search runs in two levels:

1. Points and queries are cut into blocks of ``2**block_bits`` positions; a
   window per ``(key, block)`` finds the answer when it lies in the query's
   own block.
2. Queries left open look up the first non-empty later block, using one
   summary row per non-empty block (its first point). That window spans one
   key's block summaries and distinct open query blocks, which number at most
   the positions of the key divided by the block size.

``prev_point`` is the mirror image, computed on negated positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_BITS = 16


def _nearest_following(col: str, scope: list[str], order: list[str]) -> Column:
    """First non-NULL ``col`` at or after each row in ascending ``order``.

    Written as the last non-NULL value of a running frame in descending
    order: a running frame is computed incrementally, whereas a frame reaching
    to the end of the partition is recomputed for every row.
    """
    desc = [F.col(c).desc() for c in order]
    running = Window.partitionBy(*scope).orderBy(*desc).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(col, ignorenulls=True).over(running)


def next_point(queries: DataFrame, points: DataFrame, scope: list[str], query_pos: str, point_pos: str,
               payload: list[str], strict: bool = False, block_bits: int = DEFAULT_BLOCK_BITS,
               out: str = "found") -> DataFrame:
    """Attach to each query row the first point with position ``>=`` (``>`` if strict).

    ``queries`` holds ``scope + [query_pos]`` (distinct rows are best);
    ``points`` holds ``scope + [point_pos] + payload``. The result is the
    query rows plus a struct column ``out`` with ``pos`` and the payload, NULL
    when no point follows.
    """
    item = F.struct(F.col(point_pos).alias("pos"), *[F.col(c) for c in payload])
    item_type = points.select(item.alias("i")).schema["i"].dataType
    # At equal positions the row seen first is the one a query must skip for a
    # strict search, and the one it must see for an inclusive search.
    point_kind, query_kind = (0, 1) if strict else (1, 0)
    pts = points.select(*scope, F.col(point_pos).alias("_pos"), F.lit(point_kind).alias("_kind"), item.alias("_item"))
    qs = queries.select(*scope, F.col(query_pos).alias("_pos"), F.lit(query_kind).alias("_kind"),
                        F.lit(None).cast(item_type).alias("_item"))
    both = pts.unionByName(qs).withColumn("_blk", F.shiftright(F.col("_pos"), block_bits))
    near = _nearest_following("_item", [*scope, "_blk"], ["_pos", "_kind"])
    level1 = both.withColumn("_near", near).where(F.col("_kind") == query_kind).select(
        *scope, F.col("_pos").alias(query_pos), "_blk", "_near")

    summary = points.select(*scope, F.shiftright(F.col(point_pos), block_bits).alias("_blk"), item.alias("_item")) \
        .groupBy(*scope, "_blk").agg(F.min("_item").alias("_item"))
    open_blocks = level1.where(F.col("_near").isNull()).select(*scope, "_blk").distinct()
    blocks = summary.select(*scope, "_blk", F.lit(0).alias("_kind"), "_item").unionByName(
        open_blocks.select(*scope, "_blk", F.lit(1).alias("_kind"), F.lit(None).cast(item_type).alias("_item")))
    later = _nearest_following("_item", scope, ["_blk", "_kind"])
    level2 = blocks.withColumn("_later", later).where(F.col("_kind") == 1).select(*scope, "_blk", "_later")

    joined = level1.join(level2, [*scope, "_blk"], "left")
    return joined.select(*scope, query_pos, F.coalesce("_near", "_later").alias(out))


def prev_point(queries: DataFrame, points: DataFrame, scope: list[str], query_pos: str, point_pos: str,
               payload: list[str], strict: bool = False, block_bits: int = DEFAULT_BLOCK_BITS,
               out: str = "found") -> DataFrame:
    """Attach to each query row the last point with position ``<=`` (``<`` if strict)."""
    neg_q = queries.select(*scope, (-F.col(query_pos)).alias(query_pos))
    neg_p = points.select(*scope, (-F.col(point_pos)).alias("_negpos"), F.col(point_pos).alias("_orig"), *payload)
    found = next_point(neg_q, neg_p, scope, query_pos, "_negpos", ["_orig", *payload], strict, block_bits, out)
    restored = F.when(F.col(out).isNotNull(),
                      F.struct(F.col(out)["_orig"].alias("pos"), *[F.col(out)[c].alias(c) for c in payload]))
    return found.select(*scope, (-F.col(query_pos)).alias(query_pos), restored.alias(out))
