"""Near-duplicate vectors: an exact range join in metric space.

On unit vectors a cosine threshold is a distance. Each vector belongs to the
cell of its nearest pivot and is copied to every other cell where, by the
triangle inequality, a vector within that distance could lie. Cells are then
joined independently, large ones block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.components import connected_components
from tabsift.session import scratch_path
from tabsift.sources.tables import read_table

#: Vectors per pivot, the most pivots (they are sent to all tasks), and the vectors compared with as many others at a time.
CELL_VECTORS, MOST_PIVOTS, BLOCK_VECTORS = 16_384, 512, 2_048


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # very small or large components must not vanish in squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(pivots: np.ndarray, radius: float):
    """The home cell of each vector, and the others that it must be copied to."""
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit = _unit(_matrix(batch["embedding"]))
            squares = np.maximum(2 - 2 * unit @ pivots.T, 0)
            home = squares.argmin(1)
            # For v, within `radius` of some u whose nearest pivot is p, the triangle inequality gives
            # |vp| - |vh| <= 2 * radius for v's own pivot h; dividing by |ph| instead of |vp| + |vh| keeps fewer copies.
            least = squares[np.arange(len(home)), home]
            row, cell = np.nonzero(squares - least[:, None] <= 2 * radius * apart[home] + 1e-9)
            copies = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*copies.columns, pa.array(cell, pa.int32()), pa.array(cell == home[row])], [*batch.schema.names, "cell", "home"])

    return run


def _block_links(least_cosine: float):
    """Compare a block of a cell's own vectors with a block of all its vectors."""
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        unit = _unit(_matrix(table["embedding"]))
        mine, all_ = (np.flatnonzero(table[c].to_numpy()) for c in ("as_own", "as_other"))
        linked = unit[mine] @ unit[all_].T >= least_cosine
        linked &= ids[mine][:, None] != ids[all_]
        count = linked @ copies[all_].astype(np.float64)
        a, b = np.nonzero(linked)
        left, right = mine[a], all_[b]
        label = ids.copy()
        while True:  # each vector takes the smallest id that it reaches inside the block
            new = label.copy()
            np.minimum.at(new, left, label[right])
            np.minimum.at(new, right, new[left])
            if (new == label).all():
                break
            label = new
        reached = np.unique(np.r_[left, right])
        links = pa.array(np.r_[count.astype(np.int64), np.zeros(len(reached), np.int64)])
        return pa.table({"vec_id": np.r_[ids[mine], ids[reached]], "links": links, "to": np.r_[ids[mine], label[reached]]})

    return run


def close_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link all vectors of one label whose cosine is at least ``least_cosine``, exactly.

    Reads ``vec_id``, ``embedding`` and ``label`` and returns, per row, ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` that links reach) and ``kept`` (whether that is the row itself).
    Rows with a NULL id or label, and NULL, empty, zero or non-finite vectors or
    ones with NULL components, link with nothing. Vectors of different lengths do
    not link. Equal vectors are compared once, with their number as weight. Rows that
    share a ``vec_id`` all report the most links and the smallest component of any.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    same = ["label", "embedding"]
    distinct = usable.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("width", F.size("embedding"))
    path = scratch_path(spark, "vectors")
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)

    radius = math.sqrt(2 - 2 * least_cosine)
    found = None
    for width, n in distinct.groupBy("width").count().collect():  # nearly always one
        own = distinct.where(F.col("width") == width).drop("width")
        wanted = min(MOST_PIVOTS, -(-n // CELL_VECTORS))
        pivots = own.orderBy(F.xxhash64("vec_id")).limit(wanted).select("embedding").toArrow()
        cells = own.mapInArrow(_cells(_unit(_matrix(pivots["embedding"])), radius),
                               f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in own.schema)}, cell int, home boolean")
        blocks = cells.groupBy("label", "cell").agg(F.ceil(F.count_if("home") / BLOCK_VECTORS).cast("int").alias("own_blocks"),
                                                    F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("all_blocks"))
        placed = cells.join(blocks.where("own_blocks > 0"), ["label", "cell"])
        block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
        every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
        pairs = F.flatten(F.array(
            F.when(F.col("home"), F.transform(every("all_blocks"), lambda j: F.struct(block("own_blocks").alias("i"), j.alias("j")))).otherwise(F.array()),
            F.transform(every("own_blocks"), lambda i: F.struct(i.alias("i"), block("all_blocks").alias("j")))))
        dealt = placed.withColumn("at", F.explode(F.array_distinct(pairs))).select(
            "label", "cell", "at.i", "at.j", "vec_id", "embedding", "copies",
            (F.col("home") & (block("own_blocks") == F.col("at.i"))).alias("as_own"), (block("all_blocks") == F.col("at.j")).alias("as_other"))
        links = dealt.groupBy("label", "cell", "i", "j").applyInArrow(_block_links(least_cosine), "vec_id long, links long, to long")
        found = links if found is None else found.union(links)
    if found is None:
        found = spark.createDataFrame([], "vec_id long, links long, to long")
    stored = scratch_path(spark, "vector-links")
    found.write.parquet(stored)
    found = spark.read.parquet(stored)

    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    classes = distinct.join(counts, "vec_id", "left").join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    own = usable.join(classes, same).groupBy("vec_id").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    joined = rows.select("vec_id").join(own, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def close_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label among all embeddings."""
    return close_vectors(read_table(spark, data_dir, "embeddings"))
