"""Best-fit packing of token sequences into fixed-length training sequences.

Documents are ordered by length and matched with the gaps of open sequences, a
whole length at a time: every document of that length takes a gap of the
smallest size that holds it. Where more documents want a gap size than there
are such gaps, the lowest ranks get them and the rest move on to the next size;
then the gaps shrink and the next length follows. Lengths are at most the
sequence length, so the steps need only how many documents have each length;
the documents themselves stay distributed and find their place by rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.llm.encoding import REMEMBERED, tokenizer_encoder, vocabulary_file
from tabsift.session import scratch_path
from tabsift.sources.tables import read_table


def match_lengths(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` documents of each length, the longest first, each in the smallest gap that holds it.

    Returns rows ``(length, first rank, sequence, offset, documents)``: documents
    of one length with consecutive ranks go to consecutive sequences at the same
    offset. The number of rows depends on ``capacity`` alone.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap size: runs (first sequence, how many)
    sizes: list[int] = []  # gap sizes that have runs, ascending
    runs, opened = [], 0

    def add(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first = capacity, opened
                n = -(-left // (capacity // length))
                opened += n
            fit = gap // length
            full = min(n, left // fit)
            more = left - full * fit if full < n else 0
            for slot in range(fit):
                if taken := full + (slot < more):
                    runs.append((length, rank, first, capacity - gap + slot * length, taken))
                    rank, left = rank + taken, left - taken
            add(gap - fit * length, first, full)
            if more:
                add(gap - more * length, first + full, 1)
            add(gap, first + full + (more > 0), n - full - (more > 0))
    return np.array(runs, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, remembered: int = REMEMBERED) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut it every ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer_encoder(tokenizer, remembered), np.array([end_id], np.uint32)
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for doc, tokens in zip(ids, encode(batch.column(1).to_pylist()), strict=True):
                tokens = np.r_[tokens, end]
                for start in range(0, len(tokens), capacity):
                    own = tokens[start : start + capacity]
                    rows.append((doc, start // capacity, start, len(own), zlib.crc32(own.tobytes())))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, remembered: int = REMEMBERED) -> DataFrame:
    """Pack the token ids of all documents into as few sequences of at most ``capacity`` as best fit finds.

    Reads ``doc_id`` and ``text`` alone. Only documents longer than a sequence are
    cut. Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. A NULL text is empty and packs
    its end id; rows with a NULL or repeated ``doc_id`` are packed like others.
    ``remembered`` bounds the words that a worker keeps encoded, 200 bytes each.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-pieces")
    token_pieces(docs, tokenizer, capacity, remembered=remembered).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = match_lengths(by_length, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    plan = spark.sparkContext.broadcast((runs[:, 0] << 44 | runs[:, 1], runs))

    # ranks among pieces of one length, counted in shares so that a common length is split over tasks
    shares = 1 + sum(by_length.values()) // 500_000
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = shared.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    before = before.select("length", "share", (F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = shared.withColumn("inside", inside).join(before, ["length", "share"])

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, rows = plan.value
        length, rank = length.to_numpy(), rank.to_numpy()
        run = rows[np.searchsorted(keys, length << 44 | rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])], ["sequence_id", "offset"])

    placed = ranked.withColumn("at", place("length", F.col("before") + F.col("inside")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids of the lower-case word vocabulary."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))
