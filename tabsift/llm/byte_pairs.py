"""Byte-level BPE with a segment tree: merges of one long run of text cost logarithmic time each.

The tree's leaves are byte positions; each holds the rank of the pair that
begins there, and its root names the leftmost pair of the lowest rank. A merge
changes three leaves: its own, its right half's, and its left neighbour's.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.encoding import PieceEncoder, vocabulary_file
from tabsift.sources.tables import read_table

#: How texts are split before merging: contractions, then letters, digits or other signs after at most one space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """Ranks of byte strings, as a ``.tiktoken`` file lists them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.strings = {rank: piece for piece, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN)
        self.encode = PieceEncoder(self._encode_pieces)

    def _encode_pieces(self, pieces: Iterable[str]) -> Iterable[Sequence[int]]:
        for piece in pieces:
            yield [x for part in self._split.findall(piece) for x in self.merge(part.encode())]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.strings.__getitem__, ids))

    def merge(self, part: bytes) -> list[int]:
        """Ids of one split part: merge the leftmost pair of the lowest rank until no pair has a rank."""
        if (whole := self.ranks.get(part)) is not None:
            return [whole]
        n, rank = len(part), self.ranks.get
        width = 1 << (n - 1).bit_length()
        none = 1 << 62
        # a leaf is its pair's rank, then its position, so that the minimum is also the leftmost
        tree = [none] * (2 * width)
        for i in range(n - 1):
            if (r := rank(part[i : i + 2])) is not None:
                tree[width + i] = r * width + i
        for k in range(width - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, n + 2)), list(range(-1, n))  # where the next and the previous token begin

        def put(i: int, value: int) -> None:
            k = width + i
            tree[k] = value
            while k > 1:
                other = tree[k ^ 1]
                value = value if value < other else other
                k >>= 1
                if tree[k] == value:
                    return  # nothing changes further up
                tree[k] = value

        while (least := tree[1]) != none:
            i = least & (width - 1)
            j = after[i]
            end = after[j]
            after[i], before[end] = end, i
            put(j, none)
            r = rank(part[i : after[end]]) if end < n else None
            put(i, none if r is None else r * width + i)
            if i:
                r = rank(part[before[i] : end])
                put(before[i], none if r is None else r * width + before[i])
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[part[i : after[i]]])
            i = after[i]
        return ids


@lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> BytePairs:
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text, decode the ids again, and return ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Reads ``doc_id`` and ``text`` alone; a NULL text is empty. The first digest is
    of the decimal ids joined by one space, the second of the decoded bytes.
    """
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(texts: pa.Array) -> pa.Array:
        pairs, rows = load_byte_pairs(ranks), []
        for at in range(0, len(texts), 256):
            for ids in pairs.encode(texts.slice(at, 256).to_pylist()):
                ids = ids.tolist()
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    found = docs.select(F.col("doc_id").cast("long"), run(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", "found.*")


def byte_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and decoded bytes of all documents, by digest."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))
