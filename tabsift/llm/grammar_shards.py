"""Token-id shards compressed with Re-Pair grammars and readable document by document.

A shard holds the ids of consecutive documents. Pairs of ids that recur are
replaced by new symbols again and again; the shard stores the rules, the number
of ids that each symbol stands for, and the remaining symbols. No symbol spans
two documents, so any document is decoded from its own symbols alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.llm.encoding import tokenizer_encoder, vocabulary_file
from tabsift.session import LARGE_ROWS, scratch_path
from tabsift.sources.tables import read_table

#: Ids that a shard gathers before it is written.
SHARD_IDS = 1 << 20
#: Bytes of text, on average, that are encoded together.
SLICE_BYTES = 4 << 20
#: A pair is replaced when it occurs so often; passes go on until none does.
LEAST_COUNT = 8
#: Pairs are counted by hash, in at least twice as many counters as there are pairs; a rare pair that shares one with a frequent pair becomes a rule too, which costs space only.
_HASH = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """``rules[k]`` is the pair behind symbol ``first_symbol + k``, ``lengths[k]`` the ids it stands for."""

    first_symbol: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray

    def document(self, k: int) -> np.ndarray:
        """The ids of the shard's ``k``-th document."""
        return self.expand(self.symbols[self.starts[k] : self.starts[k + 1]])

    def documents(self, begin: int, end: int) -> list[np.ndarray]:
        """The ids of consecutive documents, expanded together."""
        symbols = self.symbols[self.starts[begin] : self.starts[end]]
        cuts = np.r_[0, np.cumsum(self._sizes(symbols))][self.starts[begin : end + 1] - self.starts[begin]]
        ids = self.expand(symbols)
        return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _sizes(self, symbols: np.ndarray) -> np.ndarray:
        sizes, wide = np.ones(len(symbols), np.int64), np.flatnonzero(symbols >= self.first_symbol)
        sizes[wide] = self.lengths[symbols[wide] - self.first_symbol]
        return sizes

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Replace symbols by their pairs until only ids are left, each at its final place."""
        sizes = self._sizes(symbols)
        places, ids = np.cumsum(sizes) - sizes, np.empty(sizes.sum(), np.uint32)
        while len(symbols):
            wide = symbols >= self.first_symbol
            plain, wide = np.flatnonzero(~wide), np.flatnonzero(wide)
            ids[places[plain]] = symbols[plain]
            pairs, places = self.rules[symbols[wide] - self.first_symbol], places[wide]
            symbols, places = pairs.T.ravel(), np.r_[places, places + self._sizes(pairs[:, 0])]
        return ids


def compress_documents(documents: list[np.ndarray]) -> Grammar:
    """Build the grammar of a shard, replacing all frequent pairs of one pass at once.

    Where two frequent pairs overlap, the more frequent one is replaced. A pair
    never becomes more frequent after both its symbols exist, so a pass looks only
    at pairs that were frequent in the pass before or hold a symbol made there.
    """
    sizes = np.array([len(x) for x in documents], np.int64)
    symbols = np.concatenate([*documents, np.zeros(0, np.uint32)]).astype(np.uint32)
    closes = np.zeros(len(symbols), bool)  # symbols that end a document
    closes[np.cumsum(sizes)[sizes > 0] - 1] = True
    first = int(symbols.max()) + 1 if len(symbols) else 0
    rules = [np.zeros((0, 2), np.uint32)]
    n_symbols, live = first, np.flatnonzero(~closes)  # where pairs begin that may be frequent
    while len(live):
        pairs = (symbols[live].astype(np.uint64) << np.uint64(32)) | symbols[live + 1]
        slot = ((pairs * _HASH) >> np.uint64(63 - len(live).bit_length())).view(np.int64)
        weight = np.bincount(slot)[slot]
        frequent = np.flatnonzero(weight >= LEAST_COUNT)
        if not len(frequent):
            break
        live, pairs, slot, weight = live[frequent], pairs[frequent], slot[frequent], weight[frequent]
        # along equally frequent neighbours, as in a run of one id, every other pair is replaced
        apart = np.diff(live) > 1
        places = np.arange(len(live))
        since = places - np.maximum.accumulate(np.where(np.r_[True, apart | (weight[1:] != weight[:-1])], places, 0))
        order = 2 * weight + (since % 2 == 0)
        best = np.flatnonzero(np.r_[True, apart | (order[1:] > order[:-1])] & np.r_[apart | (order[:-1] > order[1:]), True])
        chosen, pairs, slot = live[best], pairs[best], slot[best]
        # one pair of each counter becomes a rule; others that share it wait for the next pass
        places = np.arange(len(chosen))
        ruling = np.zeros(slot.max() + 1, np.int64)
        ruling[slot] = places
        ruling = ruling[slot]
        same = np.flatnonzero(pairs[ruling] == pairs)
        is_rule = ruling == places
        symbol = (np.cumsum(is_rule) - 1)[ruling[same]]
        chosen, used = chosen[same], pairs[is_rule]
        rules.append(np.stack([used >> np.uint64(32), used & np.uint64(2**32 - 1)], 1).astype(np.uint32))
        symbols[chosen] = n_symbols + symbol
        n_symbols += len(used)
        closes[chosen] = closes[chosen + 1]
        again = np.zeros(len(symbols), bool)
        again[live] = again[chosen] = again[chosen - 1] = True
        again[closes] = False
        left = np.ones(len(symbols), bool)
        left[chosen + 1] = False
        left = np.flatnonzero(left)
        symbols, closes, live = symbols[left], closes[left], np.flatnonzero(again[left])
    lengths, made = np.ones(n_symbols, np.int64), first
    for rule in rules:
        lengths[made : made + len(rule)] = lengths[rule].sum(1)
        made += len(rule)
    ends = np.zeros(len(sizes), np.int64)
    ends[sizes > 0] = np.flatnonzero(closes) + 1
    return Grammar(first, np.concatenate(rules), lengths[first:], symbols, np.r_[0, np.maximum.accumulate(ends)])


_SHARD = pa.schema([("part", pa.int64()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("first_symbol", pa.int64()),
                    ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()), ("starts", pa.binary())])
_SHARD_SQL = ("part long, before long, n_ids long, doc_ids array<long>, first_symbol long, "
              "rules binary, lengths binary, symbols binary, starts binary")


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text, end it with ``end_id`` and write the ids to a new folder in ascending ``doc_id`` order.

    Reads ``doc_id`` and ``text`` alone. A NULL text is empty and has the end id
    only; rows without ``doc_id`` come first, and rows that share one follow each
    other. Each row of the Parquet files is one shard; ``part`` numbers the ranges
    of documents and ``before`` counts the ids of the same part's earlier shards.
    """
    def shard(part: int, before: int, ids: list, documents: list) -> pa.RecordBatch:
        g = compress_documents(documents)
        row = (part, before, int(sum(map(len, documents))), ids, g.first_symbol, *(x.tobytes() for x in (g.rules, g.lengths, g.symbols, g.starts)))
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SHARD, strict=True)], schema=_SHARD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = tokenizer_encoder(tokenizer), np.array([end_id], np.uint32)
        before, held, ids, documents, part = 0, 0, [], [], None
        for batch in batches:
            rows = 1 + min(1023, len(batch) * SLICE_BYTES // (1 + batch["text"].nbytes))
            for at in range(0, len(batch), rows):
                some = batch.slice(at, rows)
                part = some["part"][0].as_py()
                new = [np.concatenate((x, end)) for x in encode(some["text"].to_pylist())]
                ids += some["doc_id"].to_pylist()
                documents += new
                held += sum(map(len, new))
                if held >= SHARD_IDS:
                    yield shard(part, before, ids, documents)
                    before, held, ids, documents = before + held, 0, [], []
        if ids:
            yield shard(part, before, ids, documents)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id().cast("long")).mapInArrow(run, _SHARD_SQL).write.options(**LARGE_ROWS).parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                u4 = lambda name: np.frombuffer(row[name], np.uint32)
                g = Grammar(row["first_symbol"], u4("rules").reshape(-1, 2), np.frombuffer(row["lengths"], np.int64), u4("symbols"), np.frombuffer(row["starts"], np.int64))
                before = row["before"]
                for at in range(0, len(row["doc_ids"]), 256):
                    ids = g.documents(at, min(at + 256, len(row["doc_ids"])))
                    sizes = np.array([len(x) for x in ids])
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([row["part"]] * len(ids), pa.int64()), "doc_id": pa.array(row["doc_ids"][at : at + 256], pa.int64()),
                        "inside": before + np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids": pa.array([x.tobytes() for x in ids], pa.binary())})
                    before += int(sizes.sum())

    shards = spark.read.parquet(path)
    # one row for each range of documents, so at most as many as a shuffle has partitions
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    decoded = shards.mapInArrow(run, "part long, doc_id long, inside long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(parts), "part").select("doc_id", (F.col("earlier") + F.col("inside")).alias("start"), "n_tokens", "ids")


def token_shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back, and report each one's place, size and checksum."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(read_table(spark, data_dir, "documents"), path, vocabulary_file("byte_bpe_50k.json"))
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
