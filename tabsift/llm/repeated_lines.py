"""Removal of lines that an earlier document already holds, through an index of perfect hashes.

The index has one row for each shard of line hashes. A minimal perfect hash numbers
the shard's distinct lines without storing them; arrays in that order hold a
fingerprint of each line, the number of documents that have it, and the smallest of
them. Documents don't join the lines of other documents: each part of them asks the
shards once for every distinct line it has.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.hashing import from_planes, line_hashes, mix, text_slices, to_planes
from tabsift.sources.tables import read_table

#: Bytes of text whose lines one shard numbers, and whose documents one task rewrites at a time.
SHARD_BYTES, PART_BYTES = 32 << 20, 8 << 20
#: The shortest key, in code points, that counts as a repeat, and the documents that must hold it.
LEAST_CHARS, LEAST_DOCS = 10, 2


@dataclass
class PerfectHash:
    """Numbers ``n`` known 64-bit keys from 0 to ``n - 1``, by about three bits a key.

    Every level is a row of bits, twice as many as keys are left. A key that is
    alone at its place there gets the place's bit; the others try the next level.
    A key's number is the count of bits before its own.
    """

    levels: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            place = cls._places(keys, len(levels), 2 * len(keys))
            levels.append(np.bincount(place, minlength=2 * len(keys)) == 1)
            keys = keys[~levels[-1][place]]
        return cls(levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(keys + seed) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. One that wasn't known gets -1 or the number of another."""
        out, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, bits in enumerate(self.levels):
            place = self._places(keys[left], level, len(bits))
            found, rank = bits[place], np.cumsum(bits)
            out[left[found]] = before + rank[place[found]] - 1
            left, before = left[~found], before + int(rank[-1])
        return out

    def to_bytes(self) -> tuple[bytes, bytes]:
        """The lengths of the levels, and their bits."""
        return np.array([len(x) for x in self.levels], np.int64).tobytes(), np.packbits(np.concatenate([np.zeros(0, bool), *self.levels])).tobytes()

    @classmethod
    def from_bytes(cls, sizes: bytes, bits: bytes) -> PerfectHash:
        ends, flat = np.cumsum(np.frombuffer(sizes, np.int64)), np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        return cls([flat[a:b] for a, b in zip(np.r_[0, ends[:-1]], ends, strict=False)])


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(2**32 - 1)).astype(np.uint32)


def _combine(keys: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the sum of their counts and their smallest document."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    if not len(heads):
        return keys, counts, firsts
    return keys[heads], np.add.reduceat(counts[order], heads), np.minimum.reduceat(firsts[order], heads)


def _joined(blobs: Iterable[bytes], kind: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(from_planes(x).view(kind) for x in blobs)])


def _distinct_lines(shards: int, least_chars: int):
    """Of one part of the documents: every distinct line with its count and first holder, dealt by hash range."""
    schema = pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()), ("firsts", pa.binary())])

    def run(docs: pa.Table) -> pa.Table:
        ids, held = docs["doc_id"].to_numpy(), [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        known = docs["doc_id"].is_valid().to_numpy()
        for row, data, offsets in text_slices(docs["text"]):
            lines = line_hashes(data, offsets)
            text = row + lines.text
            counted = np.flatnonzero((lines.chars >= least_chars) & known[text])
            counted = counted[np.argsort(lines.keys[counted], kind="stable")]
            keys, text = lines.keys[counted], text[counted]
            new = np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][: len(keys)]  # a line counts once for each document
            held.append(_combine(keys[new], np.ones(int(new.sum()), np.int64), ids[text[new]].astype(np.int64)))
        keys, counts, firsts = _combine(*map(np.concatenate, zip(*held, strict=True)))
        # the upper 32 bits pick the shard, so that shards are ranges of the sorted keys
        shard = (((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)
        cuts = np.r_[0, np.flatnonzero(np.diff(shard)) + 1, len(shard)] if len(shard) else np.zeros(1, int)
        spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        part = docs["part"][0].as_py()
        return pa.table([pa.array([int(shard[s.start]) for s in spans], pa.int64()), pa.array([part] * len(spans), pa.int64()),
                         *(pa.array([to_planes(x[s]) for s in spans], pa.binary()) for x in (keys, counts, firsts))], schema=schema)

    return run


_INDEX = pa.schema([("shard", pa.int64()), ("sizes", pa.binary()), ("bits", pa.binary()),
                    ("fingerprints", pa.binary()), ("counts", pa.binary()), ("firsts", pa.binary())])


def _build_shard(lines: pa.Table) -> pa.Table:
    """The index row of one shard."""
    keys, counts, firsts = _combine(_joined(lines["keys"].to_pylist()), *(_joined(lines[x].to_pylist(), np.int64) for x in ("counts", "firsts")))
    known = PerfectHash.build(keys)
    at = np.argsort(known.numbers(keys))
    arrays = (_fingerprints(keys)[at], np.minimum(counts, 2**32 - 1).astype(np.uint32)[at], firsts[at])
    return pa.table([pa.array([x], f.type) for x, f in zip((lines["shard"][0].as_py(), *known.to_bytes(), *(x.tobytes() for x in arrays)), _INDEX, strict=True)], schema=_INDEX)


def _probe_shard(least_docs: int):
    """Answer every part's lines from the shard's arrays: those that enough documents hold, with the first of them."""
    schema = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("firsts", pa.binary())])

    def run(lines: pa.Table, index: pa.Table) -> pa.Table:
        rows = []
        for shard in index.to_pylist():  # one row, or none
            known = PerfectHash.from_bytes(shard["sizes"], shard["bits"])
            prints, counts, firsts = (np.frombuffer(shard[x], t) for x, t in (("fingerprints", np.uint32), ("counts", np.uint32), ("firsts", np.int64)))
            parts, blobs = lines["part"].to_pylist(), [from_planes(x) for x in lines["keys"].to_pylist()]
            keys = np.concatenate([np.zeros(0, np.uint64), *blobs])
            owner = np.repeat(np.arange(len(blobs)), [len(x) for x in blobs])
            number = known.numbers(keys)
            held = number >= 0
            held[held] = (prints[number[held]] == _fingerprints(keys[held])) & (counts[number[held]] >= least_docs)
            keys, first, owner = keys[held], firsts[number[held]], owner[held]
            ends = np.searchsorted(owner, np.arange(len(blobs) + 1))
            rows += [(parts[k], to_planes(keys[a:b]), to_planes(first[a:b])) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def _rewrite(least_chars: int):
    """Drop from a part's documents the lines that an earlier document holds."""
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        keys, firsts = _joined(answers["keys"].to_pylist()), _joined(answers["firsts"].to_pylist(), np.int64)
        order = np.argsort(keys)
        keys, firsts = keys[order], firsts[order]
        ids, known = docs["doc_id"].to_numpy(), docs["doc_id"].is_valid().to_numpy()
        n_lines, n_dropped, kept = [], [], []
        for row, data, offsets in text_slices(docs["text"]):
            lines = line_hashes(data, offsets)
            text, gone = row + lines.text, np.zeros(len(lines.text), bool)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, lines.keys), len(keys) - 1)
                gone = (keys[at] == lines.keys) & (lines.chars >= least_chars) & known[text] & (firsts[at] < ids[text])
            first = np.searchsorted(lines.text, np.arange(len(offsets)))
            for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                n_lines.append(int(b - a))
                n_dropped.append(int(gone[a:b].sum()))
                if n_dropped[-1]:
                    kept.append(b"\n".join(data[s:e].tobytes() for s, e in zip(lines.begins[a:b][~gone[a:b]], lines.ends[a:b][~gone[a:b]], strict=True)))
                else:
                    kept.append(data[offsets[k] : offsets[k + 1]].tobytes())
        return pa.table({"doc_id": docs["doc_id"], "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64()),
                         "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    return run


def drop_repeated_lines(docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Drop each line that at least ``least_docs`` documents hold, except in the smallest ``doc_id`` holding it.

    Lines end at ``\\n``. They compare without the white space (space, ``\\t\\n\\v\\f\\r``)
    around them and with A-Z in lower case; those of fewer than ``least_chars`` code
    points then always stay. Reads ``doc_id`` and ``text`` alone and returns, per row,
    ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept_text``.

    A NULL or empty text is one empty line. The first holder keeps all its copies of
    a line, and so does each row that shares its ``doc_id``. Rows without a
    ``doc_id`` neither lose lines nor cost others theirs. An empty table gives an
    empty table. Two lines are taken for one if their 64-bit hashes agree.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, parts = 1 + size // SHARD_BYTES, F.lit(1 + size // PART_BYTES)
    dealt = docs.withColumn("part", F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), parts))
    lines = dealt.groupBy("part").applyInArrow(_distinct_lines(shards, least_chars), "shard long, part long, keys binary, counts binary, firsts binary")
    index = lines.groupBy("shard").applyInArrow(
        _build_shard, "shard long, sizes binary, bits binary, fingerprints binary, counts binary, firsts binary")
    answers = lines.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_probe_shard(least_docs), "part long, keys binary, firsts binary")
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _rewrite(least_chars), "doc_id long, n_lines long, n_dropped long, kept_text string")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated lines leaves of every document: line counts and a digest of the kept text."""
    found = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
