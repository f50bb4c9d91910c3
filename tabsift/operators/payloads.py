"""Splitting large binary values into bounded rows, and putting them back.

A sink with a record-size limit (a message queue, a row store) cannot take a
multi-megabyte value in one row. ``chunk`` cuts each value into rows of at
most ``size`` bytes; ``reassemble`` checks what arrived and concatenates the
chunks of every complete transfer in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest chunk in bytes.
CHUNK_BYTES = 10024

CHUNK_COLS = ["chunk_idx", "n_chunks", "chunk"]


def chunk(df: DataFrame, id_col: str, payload_col: str, size: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk: ``id, chunk_idx, n_chunks, chunk``.

    Chunk ``j`` holds bytes ``j*size`` to ``(j+1)*size``; only the last is
    shorter. Splitting is by bytes, so a multi-byte character can straddle two
    chunks. NULL and empty payloads give no rows.
    """
    n = F.ceil(F.length(F.col(payload_col)) / F.lit(size)).cast("int")
    sized = df.where(F.col(payload_col).isNotNull() & (F.length(F.col(payload_col)) > 0)).select(
        F.col(id_col), F.col(payload_col).alias("_payload"), n.alias("n_chunks"))
    exploded = sized.select(id_col, "_payload", "n_chunks",
                            F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("chunk_idx"))
    piece = F.substr(F.col("_payload"), F.col("chunk_idx") * size + 1, F.lit(size))
    return exploded.select(id_col, F.col("chunk_idx").cast("int"), "n_chunks", piece.alias("chunk"))


def transfer_status(chunks: DataFrame, id_col: str = "payload_id") -> DataFrame:
    """Per payload: the evidence for completeness, from identical-row-deduplicated chunks.

    Columns: ``id, complete, n_chunks (agreed count or NULL), n_received,
    k (largest stated count), received array<int>, conflicting array<int>,
    stated_counts array<int>``. All arrays are bounded by a transfer's own
    chunk count.
    """
    once = chunks.select(id_col, *CHUNK_COLS).dropDuplicates([id_col, *CHUNK_COLS])
    per_idx = once.groupBy(id_col, "chunk_idx").agg(F.count_distinct("chunk").alias("versions"),
                                                    F.collect_set("n_chunks").alias("stated"))
    per_payload = per_idx.groupBy(id_col).agg(
        F.array_sort(F.collect_list("chunk_idx")).alias("received"),
        F.array_sort(F.collect_list(F.when(F.col("versions") > 1, F.col("chunk_idx")))).alias("conflicting"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("stated")))).alias("stated_counts"))
    k = F.array_max("stated_counts")
    agreed = F.when(F.size("stated_counts") == 1, k)
    covered = (F.size("received") == k) & (F.array_min("received") == 0) & (F.array_max("received") == k - 1)
    complete = (F.size("stated_counts") == 1) & (k >= 1) & covered & (F.size("conflicting") == 0)
    return per_payload.select(id_col, complete.alias("complete"), agreed.cast("int").alias("n_chunks"),
                              F.size("received").cast("int").alias("n_received"), k.cast("int").alias("k"),
                              "received", "conflicting", "stated_counts")


def reassemble(chunks: DataFrame, id_col: str = "payload_id") -> DataFrame:
    """``id, complete, n_chunks, n_received, payload`` per transfer.

    Completeness is decided first from counts; only complete transfers are
    concatenated (``listagg`` ordered by ``chunk_idx``), so conflicting or
    partial transfers never build a value.
    """
    status = transfer_status(chunks, id_col)
    once = chunks.select(id_col, *CHUNK_COLS).dropDuplicates([id_col, *CHUNK_COLS])
    done = once.join(status.where("complete").select(id_col), id_col, "left_semi")
    joined = done.groupBy(id_col).agg(F.expr("listagg(chunk) WITHIN GROUP (ORDER BY chunk_idx)").alias("payload"))
    return status.join(joined, id_col, "left").select(id_col, "complete", "n_chunks", "n_received", "payload")


def gaps(chunks: DataFrame, id_col: str = "payload_id") -> DataFrame:
    """Why each incomplete transfer is incomplete.

    ``missing``: indexes 0 to k-1 never received (k the largest stated count);
    ``conflicting``: indexes received with two different chunks;
    ``out_of_range``: indexes below 0 or at least k; ``stated_counts``.
    """
    status = transfer_status(chunks, id_col).where(~F.col("complete"))
    expected = F.when(F.col("k") >= 1, F.sequence(F.lit(0), F.col("k") - 1)).otherwise(F.array().cast("array<int>"))
    return status.select(
        id_col,
        F.array_sort(F.array_except(expected, F.col("received"))).alias("missing"),
        "conflicting",
        F.filter("received", lambda i: (i < 0) | (i >= F.col("k"))).alias("out_of_range"),
        "stated_counts")


def roundtrip(df: DataFrame, id_col: str, payload_col: str, size: int = CHUNK_BYTES) -> DataFrame:
    """Chunk and reassemble every non-NULL payload and compare with the original.

    Returns ``id, n_chunks, restored_equal``; an empty payload has no chunks
    and restores as empty.
    """
    originals = df.where(F.col(payload_col).isNotNull()).select(id_col, F.col(payload_col).alias("_orig"))
    chunks = chunk(originals, id_col, "_orig", size)
    restored = reassemble(chunks, id_col).select(id_col, F.col("n_chunks").alias("_n"), F.col("payload").alias("_back"))
    joined = originals.join(restored, id_col, "left")
    back = F.coalesce(F.col("_back"), F.lit(b"").cast("binary"))
    return joined.select(id_col, F.coalesce("_n", F.lit(0)).cast("int").alias("n_chunks"),
                         (back == F.col("_orig")).alias("restored_equal"))
