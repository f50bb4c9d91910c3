"""Alignment of two tokenizers' tokens on the same texts.

Both vocabularies encode each text. The character spans that the libraries report
say where most tokens end; tokens that end inside a character are placed by their
decoded bytes. Where tokens of both end at one byte, a group closes. Tokens whose
bytes overlap are linked, and Spark counts in how many documents each pair of ids
is linked, which shows the usual counterpart of an id.

Neither vocabulary has a token that goes on after a word's end with a space, so that
words are aligned once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.encoding import vocabulary_file
from tabsift.session import LARGE_ROWS, stored
from tabsift.sources.tables import read_table

#: A cut lies before each space that follows something other than white space, but for the text's last white space.
_WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+")
_WHOLE = re.compile(r"(?s).+")
#: Words that a chunk of documents gathers before it is passed on, and distinct words that a worker remembers.
CHUNK_WORDS, REMEMBERED = 1 << 20, 700_000
#: Documents, and about how many bytes of their texts, that are added to a chunk at once.
SLICE_DOCS, SLICE_BYTES = 128, 4 << 20
#: New words aligned at once: the tokenizers return about a kilobyte for each.
NEW_WORDS = 1 << 13
_DOC_FIELDS = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]


def byte_level_alphabet() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}


class Tokens(NamedTuple):
    """One vocabulary's tokens of several words: ids, and the spans of characters that they cover, counted over all words."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    per_word: np.ndarray


def token_ends(tokens: Tokens, sizes: np.ndarray, byte_at: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, given the bytes of each (``sizes``) and where each character begins.

    A span gives it unless it is empty or reaches into the next one: then the token
    ends inside a character, and the bytes since the last clear end say where.
    """
    begins, ends = byte_at[tokens.begins], byte_at[tokens.ends]
    clear = (begins < ends) & (ends <= np.r_[begins[1:], byte_at[-1:]])
    last = np.maximum.accumulate(np.where(clear, np.arange(1, len(ends) + 1), 0))
    decoded = np.r_[0, np.cumsum(sizes)]
    return np.r_[0, ends][last] + decoded[1:] - decoded[last]


class WordAligner:
    """Aligned words by number, with their token counts, groups and links (as numbers of id pairs)."""

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a worker has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first, self._second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self._first.encode_special_tokens = True
        alphabet, m = byte_level_alphabet(), self._second
        names = [self._first.id_to_token(i) or "" for i in range(self._first.get_vocab_size())]
        first_bytes = [bytes(map(alphabet.get, t)) if all(c in alphabet for c in t) else t.encode() for t in names]
        names = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        second_bytes = [bytes([int(t[3:5], 16)]) if m.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(names)]
        self._bytes = first_bytes, second_bytes
        self._sizes = [np.array(list(map(len, x))) for x in self._bytes]
        self._most = max(map(len, self._bytes))
        #: Every id with each sign that may follow it in the text of the groups.
        self._texts = np.array([f"{i}{sign}" for sign in ",|;\n" for i in range(self._most)], object)
        self.words = _WHOLE if any(re.search("[^▁]▁", t) for t in names) else _WORDS
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: The groups' text of each word; none where the bytes of a vocabulary's tokens differ from the word's.
        self.text, self.text_ends = array("B"), array("Q", [0])
        self.sizes, self.link_ends, self.links = array("I"), array("Q", [0]), array("I")
        self.pairs: dict[int, int] = {}

    def _tokens(self, words: list[str], first_char: np.ndarray) -> tuple[Tokens, Tokens]:
        """Both vocabularies' tokens. Each word begins with a space, which the second adds by itself."""
        a = self._first.encode_batch(words, add_special_tokens=False)
        b = self._second.encode([x[1:] for x in words], return_type="offset_mapping", num_threads=1)
        out = []
        for ids, spans in (([x.ids for x in a], [x.offsets for x in a]), ([x["ids"] for x in b], [x["offsets"] for x in b])):
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            span = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * int(n.sum())).reshape(-1, 2)
            if out:
                span += 1
                span[(np.cumsum(n) - n)[n > 0], 0] = 0
            span += np.repeat(first_char, n)[:, None]
            out.append(Tokens(np.fromiter(chain.from_iterable(ids), np.int64, len(span)), span[:, 0], span[:, 1], n))
        return tuple(out)

    def learn(self, words: Iterable[str]) -> None:
        """Align words that aren't known."""
        if not (words := list(words)):
            return
        raw, chars = [x.encode() for x in words], np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(raw), np.uint8)
        byte_at = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
        both = self._tokens(words, np.cumsum(chars) - chars)
        good, number = np.ones(len(words), bool), np.arange(len(words))
        for tokens, names in zip(both, self._bytes, strict=True):
            pieces = map(names.__getitem__, tokens.ids.tolist())
            good &= np.fromiter((b"".join(islice(pieces, n)) == x for n, x in zip(tokens.per_word.tolist(), raw, strict=True)), bool, len(words))
        ids, ends, owner = [], [], []
        for tokens, sizes in zip(both, self._sizes, strict=True):
            word = np.repeat(number, tokens.per_word)
            kept = good[word]
            ids.append(tokens.ids[kept])
            ends.append(token_ends(tokens, sizes[tokens.ids], byte_at)[kept])
            owner.append(word[kept])
        # between two neighbouring ends of either vocabulary lies one token of each
        cuts, common = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        a, b = (np.searchsorted(x, cuts) for x in ends)
        pairs, link = np.unique(ids[0][a] << 32 | ids[1][b], return_inverse=True)
        pairs = np.fromiter((self.pairs.setdefault(x, len(self.pairs)) for x in pairs.tolist()), np.uint32, len(pairs))
        count = lambda x: np.bincount(x, minlength=len(words))
        links = count(owner[0][a])
        self.link_ends.frombytes((np.cumsum(links) + len(self.links)).astype(np.uint64).tobytes())
        self.links.frombytes(pairs[link].tobytes())
        # a group's ids of the first vocabulary come before those of the second
        side = np.concatenate([2 * np.searchsorted(common, ends[0]), 2 * np.searchsorted(common, ends[1]) + 1])
        order = np.argsort(side, kind="stable")
        side, of, listed = side[order], np.concatenate(owner)[order], np.concatenate(ids)[order]
        last = lambda x: np.r_[x[1:] != x[:-1], True][: len(x)]
        sign = last(side).astype(np.int64) + last(side >> 1) + last(of)
        text = np.frombuffer("".join(self._texts[sign * self._most + listed].tolist()).encode(), np.uint8).copy()
        word_ends = np.flatnonzero(text == ord("\n"))
        text[word_ends] = ord(";")  # a document's groups are those of its words, one after the other
        groups = count(of[last(side >> 1)])
        self.sizes.frombytes(np.stack([count(owner[0]), count(owner[1]), groups, links], 1).astype(np.uint32).tobytes())
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.text_ends.frombytes((np.r_[0, word_ends + 1][np.cumsum(good)] + len(self.text)).astype(np.uint64).tobytes())
        self.text.frombytes(text.tobytes())


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges that begin at ``starts``, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _groups_digest(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> str:
    """SHA-256 of the words' groups, without the sign that ends the last one; empty if a word has none."""
    if not len(sizes) or not sizes.all():
        return ""
    sizes[-1] -= 1
    digest = hashlib.sha256()
    for at in range(0, len(sizes), 1 << 16):
        digest.update(text[_spread(starts[at : at + (1 << 16)], sizes[at : at + (1 << 16)])])
    return digest.hexdigest()


class Chunk:
    """Aligned documents, with the id pairs that they link and in how many of them each one is."""

    def __init__(self, aligner: WordAligner):
        self.aligner, self.docs, self.numbers, self.held = aligner, [], [], 0
        self.pair_docs = np.zeros(0, np.int64)

    def add(self, ids: list, texts: list[str | None]) -> None:
        x, words = self.aligner, [self.aligner.words.findall(" " + t) if t else [] for t in texts]
        new = iter(set().union(*words).difference(x.known))
        while some := list(islice(new, NEW_WORDS)):
            x.learn(some)
        numbers, text, text_ends = [], np.frombuffer(x.text, np.uint8), np.frombuffer(x.text_ends, np.uint64).astype(np.int64)
        for doc_id, ws in zip(ids, words, strict=True):
            number = np.fromiter(map(x.known.__getitem__, ws), np.int64, len(ws))
            digest = _groups_digest(text, text_ends[number], text_ends[number + 1] - text_ends[number])
            number = number.astype(np.uint32) if digest else np.zeros(0, np.uint32)
            sizes = np.frombuffer(x.sizes, np.uint32).reshape(-1, 4)[number].sum(0, dtype=np.int64).tolist()
            self.docs.append((doc_id, *sizes, digest))
            numbers.append(number)
        self.numbers += numbers
        self.held += sum(map(len, numbers))
        flat = np.concatenate(numbers)
        ends = np.frombuffer(x.link_ends, np.uint64).astype(np.int64)
        sizes = ends[flat + 1] - ends[flat]
        pair = np.frombuffer(x.links, np.uint32)[_spread(ends[flat], sizes)]
        self.pair_docs = np.r_[self.pair_docs, np.zeros(len(x.pairs) - len(self.pair_docs), np.int64)]
        past = np.r_[0, np.cumsum(sizes)][np.cumsum([0, *map(len, numbers)])]
        for start, end in zip(past[:-1], past[1:], strict=True):
            self.pair_docs[pair[start:end]] += 1  # adds one for each distinct pair, however often a document has it

    def row(self, number: int) -> pa.RecordBatch:
        """The chunk as one row: words and pairs are numbered anew, by those that it has."""
        x, flat = self.aligner, np.concatenate(self.numbers)
        pairs = np.flatnonzero(self.pair_docs)
        ids = np.fromiter(x.pairs, np.int64, len(x.pairs))[pairs]
        has = np.zeros(len(x.known) + 1, bool)
        has[flat] = True
        words = np.flatnonzero(has)
        ends = np.frombuffer(x.link_ends, np.uint64).astype(np.int64)
        sizes = ends[words + 1] - ends[words]
        links = np.searchsorted(pairs, np.frombuffer(x.links, np.uint32)[_spread(ends[words], sizes)])
        docs = pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*self.docs, strict=True), _DOC_FIELDS, strict=True)], [n for n, _ in _DOC_FIELDS])
        linked = pa.StructArray.from_arrays([pa.array(ids >> 32, pa.int32()), pa.array(ids & 2**32 - 1, pa.int32()), pa.array(self.pair_docs[pairs], pa.int64())], ["a", "b", "n"])
        whole = lambda v: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
        blobs = ((np.cumsum(has) - 1)[flat], [len(n) for n in self.numbers], links, sizes)
        return pa.RecordBatch.from_pydict({"chunk": pa.array([number], pa.int64()), "docs": whole(docs), "pairs": whole(linked)} | {
            name: pa.array([np.asarray(v, np.uint32).tobytes()], pa.binary()) for name, v in zip(("words", "doc_words", "links", "word_links"), blobs, strict=True)})


_CHUNK_SQL = ("chunk long, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, "
              "pairs array<struct<a:int,b:int,n:long>>, words binary, doc_words binary, links binary, word_links binary")


@lru_cache(maxsize=1)
def _aligner(first: str, second: str) -> WordAligner:
    return WordAligner(first, second)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.flatnonzero((np.arange(len(ends)) % SLICE_DOCS == 0) | (np.diff(ends // SLICE_BYTES, prepend=0) > 0)).tolist()
    for start, end in zip(starts, [*starts[1:], len(ends)], strict=True):
        yield batch.slice(start, end - start)


def _aligned_chunks(first: str, second: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(first, second), TaskContext.get().partitionId() << 32
        chunk = Chunk(aligner)
        for batch in batches:
            for some in _slices(batch):
                chunk.add(some["doc_id"].to_pylist(), some["text"].to_pylist())
                if chunk.held >= CHUNK_WORDS or len(chunk.docs) >= CHUNK_WORDS or len(aligner.known) > REMEMBERED:
                    yield chunk.row(number)
                    if len(aligner.known) > REMEMBERED:
                        aligner.forget()
                    chunk, number = Chunk(aligner), number + 1
        if chunk.docs:
            yield chunk.row(number)

    return run


def _with_counts(chunk: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the counts of a chunk's pairs over the links of each of its documents."""
    row = chunk.to_pylist()[0]
    words, doc_words, links, word_links = (np.frombuffer(row[x], np.uint32).astype(np.int64) for x in ("words", "doc_words", "links", "word_links"))
    at, out = pairs["pos"].to_numpy(), []
    for name in ("best", "n"):
        value = np.zeros(len(at), np.int64)
        value[at] = pairs[name].to_numpy()
        sums = lambda v, sizes: np.diff(np.r_[0, np.cumsum(v)][np.r_[0, np.cumsum(sizes)]])
        out.append(pa.array(sums(sums(value[links], word_links)[words], doc_words), pa.int64()))
    docs = chunk["docs"].combine_chunks().flatten()
    fields = {name: docs.field(name) for name, _ in _DOC_FIELDS}
    return pa.table({**fields, "n_best": out[0], "count_sum": out[1]})


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Align the tokens of a byte-level ``tokenizers`` file and of a ``sentencepiece`` model on every text.

    Both encode the text after one space (the second adds it by itself); strings of
    special tokens are ordinary text. Reads ``doc_id`` and ``text`` alone and
    returns, per row, ``doc_id``, the number of tokens (``n_a``, ``n_b``), groups and
    links, ``groups_sha256`` of the groups' ids, ``n_best`` (links of an id of the
    first vocabulary to the counterpart that most documents link it to, ties
    included) and ``count_sum`` (the documents that link each pair, summed over the
    links).

    A text that is NULL, empty, or not given back by both vocabularies' tokens has
    zeros and an empty digest, and counts for no pair. Each row counts as a document
    of its own, whatever its ``doc_id``. An empty table gives an empty table.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chunks = stored(texts.mapInArrow(_aligned_chunks(first, second), _CHUNK_SQL), "aligned-texts", **LARGE_ROWS)
    pairs = chunks.select("chunk", F.posexplode("pairs").alias("pos", "pair")).select("chunk", "pos", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    scores = counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    found = pairs.drop("n").join(scores, ["a", "b"]).select(F.col("chunk").alias("of"), "pos", "n", "best")
    return chunks.drop("pairs").groupBy("chunk").cogroup(found.groupBy("of")).applyInArrow(
        _with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match on all documents."""
    found = align_tokenizers(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
