"""Removal of repeated passages: word windows that an earlier document already holds.

Every window of ``width`` consecutive words is hashed. Spark groups the hashes
by range and finds, for each, the smallest document that holds it; a window is
a repeat in every other document. The repeats of a document merge into maximal
intervals of words, which are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.hashing import from_planes, text_slices, to_planes, window_hashes, word_hashes
from tabsift.sources.tables import read_table

#: Windows hashed before a task sorts them and sends them on.
CHUNK_WINDOWS = 1 << 20
#: Bytes of text whose windows one grouping task takes, and whose documents one rewriting task takes.
BUCKET_BYTES, PART_BYTES = 12 << 20, 8 << 20


def _next_prime(n: int) -> int:
    while any(n % k == 0 for k in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def _by_key(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Split sorted ``keys`` and its columns into runs of one key."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(keys)], strict=True):
        if end > start:
            yield keys[start], *(c[start:end] for c in columns)


def _first_holders(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with their smallest document, and the (hash, document) pairs of all other holders."""
    order = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[order], docs[order]
    heads = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, int)
    least = np.minimum.reduceat(docs, heads) if len(hashes) else docs
    later = docs > np.repeat(least, np.diff(np.r_[heads, len(hashes)]))
    return hashes[heads], least, hashes[later], docs[later]


def _window_rows(width: int, buckets: int):
    """Per chunk of texts: each distinct window with its first holder, dealt by hash range; known repeats ride along."""
    schema = pa.schema([("bucket", pa.int64()), ("known", pa.bool_()), ("hashes", pa.binary()), ("docs", pa.binary())])

    def send(parts: list) -> pa.RecordBatch:
        hashes, docs, again, holders = _first_holders(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        rows = [[], [], [], []]
        for known, h, d in ((False, hashes, docs), (True, again, holders)):
            # the upper 32 bits pick the bucket, so that buckets are ranges of the sorted hashes
            for bucket, hs, ds in _by_key(((h >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), h, d):
                for column, value in zip(rows, (int(bucket), known, to_planes(hs), to_planes(ds)), strict=True):
                    column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, schema.types, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, text = window_hashes(*word_hashes(data, offsets), width)
                parts.append((hashes, ids[row + text]))
                held += len(hashes)
                if held >= CHUNK_WINDOWS:
                    yield send(parts)
                    parts, held = [], 0
        if held:
            yield send(parts)

    return run


def _repeat_rows(parts: int):
    """Of one hash range: the windows that a smaller document holds, dealt by document."""
    def run(table: pa.Table) -> pa.Table:
        known = np.array(table["known"].to_pylist(), bool)
        hashes = [from_planes(x) for x in table["hashes"].to_pylist()]
        docs = [from_planes(x).view(np.int64) for x in table["docs"].to_pylist()]
        pick = lambda blobs, want: np.concatenate([x[:0] for x in blobs] + [x for x, k in zip(blobs, known, strict=True) if k == want])
        _, _, again, holders = _first_holders(pick(hashes, False), pick(docs, False))
        again, holders = np.r_[again, pick(hashes, True)], np.r_[holders, pick(docs, True)]
        part = holders % parts
        order = np.argsort(part, kind="stable")
        rows = [(int(p), to_planes(h), to_planes(d)) for p, h, d in _by_key(part[order], again[order], holders[order])]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({"part": pa.array(columns[0], pa.int64()), "hashes": pa.array(columns[1], pa.binary()),
                         "docs": pa.array(columns[2], pa.binary())})

    return run


def _intervals(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.r_[0, covered.astype(np.int8), 0]))
    return [{"first": int(a), "past": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _rewrite(width: int):
    """Remove a part's repeats from its documents."""
    span = pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))

    def run(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        hashes = [from_planes(x) for x in repeats["hashes"].to_pylist()]
        holders = [from_planes(x).view(np.int64) for x in repeats["docs"].to_pylist()]
        marked: dict[int, np.ndarray] = {}
        if hashes:
            again, holder = np.concatenate(hashes), np.concatenate(holders)
            order = np.argsort(holder, kind="stable")
            marked = {int(d): h for d, h in _by_key(holder[order], again[order])}
        ids, out = docs["doc_id"].to_pylist(), [[], [], [], []]
        texts = docs["text"].combine_chunks()
        for row, data, offsets in text_slices(texts):
            for k in range(len(offsets) - 1):
                own = data[offsets[k] : offsets[k + 1]]
                words = own.tobytes().split()
                covered = np.zeros(len(words), bool)
                if (again := marked.get(ids[row + k])) is not None:
                    found, _ = window_hashes(*word_hashes(own, np.array([0, len(own)])), width)
                    starts = np.flatnonzero(np.isin(found, again))
                    change = np.zeros(len(words) + 1, np.int32)
                    change[starts] += 1
                    change[starts + width] -= 1
                    covered = np.cumsum(change)[:-1] > 0
                out[0].append(len(words))
                out[1].append(int(covered.sum()))
                out[2].append(_intervals(covered))
                out[3].append(b" ".join(compress(words, ~covered) if out[1][-1] else words))
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(out[0], pa.int64()), "n_removed": pa.array(out[1], pa.int64()),
                         "removed": pa.array(out[2], span), "kept_text": pa.array(out[3], pa.binary()).cast(pa.string())})

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove from each text the words of every ``width``-word window that a smaller ``doc_id`` also holds.

    Reads ``doc_id`` and ``text`` alone and returns, per row, ``doc_id``,
    ``n_words``, ``n_removed``, ``removed`` (intervals of word positions, the end
    exclusive) and ``kept_text`` (the other words, joined by one space). Repeats
    are judged on the texts as given. A NULL text has no words. Rows that share
    a ``doc_id`` do not remove each other's words, and rows without one neither
    lose words nor cost others theirs. An empty table gives an empty table.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, parts = 1 + size // BUCKET_BYTES, _next_prime(2 + size // PART_BYTES)
    windows = docs.where("doc_id IS NOT NULL").mapInArrow(
        _window_rows(width, buckets), "bucket long, known boolean, hashes binary, docs binary")
    repeats = windows.groupBy("bucket").applyInArrow(_repeat_rows(parts), "part long, hashes binary, docs binary")
    dealt = docs.withColumn("part", F.coalesce(F.pmod("doc_id", F.lit(parts)), F.pmod(F.xxhash64("text"), F.lit(parts))))
    return dealt.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(
        _rewrite(width), "doc_id long, n_words long, n_removed long, removed array<struct<first:int,past:int>>, kept_text string")


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removal of 13-word repeats leaves of every document: word counts and a digest of the kept text."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
