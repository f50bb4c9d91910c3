"""Credentials in texts, found through a trigram index.

Each rule's pattern is turned into a Boolean query over trigrams that every
match must contain. An inverted index lists the documents that hold each of
these trigrams; intersecting its postings leaves few candidates, and only those
run the pattern. Rules that imply no trigram scan every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.hashing import text_slices
from tabsift.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("host_token", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
)
#: The rules that every report counts, in the order in which ties are listed.
BASE_KINDS = ("assign", "access", "hex")

#: A query is a set of alternatives; each is a set of trigrams that must all occur. The empty alternative always holds.
Query = frozenset[frozenset[str]]
_ANYTHING: Query = frozenset([frozenset()])


def _trigrams(text: str) -> Query:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return frozenset([frozenset(text[i : i + 3] for i in range(len(text) - 2))])


def _both(a: Query, b: Query) -> Query:
    return frozenset(x | y for x in a for y in b)


def _query(items) -> Query:
    """Trigrams of a parsed pattern: literals in a row give theirs, branches are alternatives, optional parts give none."""
    found, literal = _ANYTHING, ""
    for kind, value in [*items, (None, None)]:
        if kind is op.LITERAL and value < 128:
            literal += chr(value)
            continue
        found, literal = _both(found, _trigrams(literal)), ""
        if kind is op.SUBPATTERN:
            found = _both(found, _query(value[3]))
        elif kind is op.BRANCH:
            found = _both(found, frozenset().union(*map(_query, value[1])))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            found = _both(found, _query(value[2]))
    return _ANYTHING if frozenset() in found else found


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, of which every match of ``pattern`` holds at least one whole alternative."""
    return _query(parser.parse(pattern))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, row_key)`` of the given trigrams over all texts of ``docs(row_key, text)``, A-Z in lower case."""
    codes = np.zeros(1 << 24, np.uint8)
    for k, gram in enumerate(trigrams):
        codes[int.from_bytes(gram.encode())] = k + 1
    wanted = docs.sparkSession.sparkContext.broadcast(codes)
    lower = np.arange(256, dtype=np.uint32)
    lower[65:91] += 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for row, data, offsets in text_slices(batch["text"]):
                chars = lower[data]
                hits = wanted.value[(chars[:-2] << 16) | (chars[1:-1] << 8) | chars[2:]]
                at = np.flatnonzero(hits)
                text = np.searchsorted(offsets, at, "right") - 1
                inside = at + 3 <= offsets[text + 1]
                pairs = np.unique(text[inside] * 256 + hits[at[inside]])
                yield pa.RecordBatch.from_pydict({"trigram": pa.array(pairs % 256 - 1, pa.int32()), "row_key": keys[row + pairs // 256]})

    return docs.mapInArrow(run, "trigram int, row_key long")


def _holds(query: Query, numbers: dict[str, int], present: Column) -> Column:
    masks = [sum(1 << numbers[g] for g in grams) for grams in query]
    tests = [present.bitwiseAND(F.lit(m)) == F.lit(m) for m in sorted(masks)]
    return F.array_contains(F.array(*tests), True)


def find_spans(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets in code points; matches that are too short are dropped, not retried."""
    return [(rule.kind, *m.span()) for rule, pattern in rules for m in pattern.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Each row as a struct, and ``applies``: for each rule, whether the text may match it; NULL where only rules without trigrams may."""
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({g for q in queries if q != _ANYTHING for grams in q for g in grams})
    if len(trigrams) > 62:
        raise ValueError(f"the rules name {len(trigrams)} trigrams; one mask holds 62")
    numbers = {g: k for k, g in enumerate(trigrams)}

    # a row's key takes in its plain columns, so that rows of one text spread over all tasks; equal rows share their postings
    plain = [f"`{f.name.replace('`', '``')}`" for f in docs.schema if f.dataType.typeName() not in ("array", "map", "struct", "variant")]
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(*plain).alias("row_key"))
    postings = trigram_index(keyed.select("row_key", F.col("row.text").cast("string").alias("text")), trigrams)
    present = postings.groupBy("row_key").agg(F.expr("bit_or(shiftleft(1L, trigram))").alias("present"))
    tests = [F.lit(True) if q == _ANYTHING else F.coalesce(_holds(q, numbers, F.col("present")), F.lit(False)) for q in queries]
    return keyed.join(present.select("row_key", F.array(*tests).alias("applies")), "row_key", "left").select("row", "applies")


def _replaced(found: DataFrame, columns: list[str], name: str, value: Column) -> DataFrame:
    """The rows of :func:`_with_candidates` as they were, with column ``name`` replaced or added."""
    return found.select(*(value.alias(c) if c == name else F.col("row").getField(c).alias(c) for c in dict.fromkeys([*columns, name])))


def _ordered_spans(texts: pa.Array, applies: pa.Array, rules: tuple[Rule, ...]) -> Iterator[tuple[str | None, list[tuple[str, int, int]]]]:
    """Each text with the spans of the rules that may match it, by start, then by the order of ``rules``."""
    compiled = [(r, re.compile(r.pattern, re.ASCII)) for r in rules]
    order = {r.kind: k for k, r in enumerate(rules)}
    always = [trigram_query(r.pattern) == _ANYTHING for r in rules]
    for text, flags in zip(texts.to_pylist(), applies.to_pylist(), strict=True):
        spans = find_spans(text or "", [x for x, f in zip(compiled, flags or always, strict=True) if f])
        yield text, sorted(spans, key=lambda s: (s[1], order[s[0]]))


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secret_spans``, an array of ``(kind, start, end)`` in code points, to every row.

    All other columns stay as they are (one named ``secret_spans`` is replaced).
    Rows with a NULL or empty text have no spans. Spans are ordered by start, then
    by the order of ``rules``. Rows need no key: a NULL or repeated ``doc_id`` does no harm.
    """
    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def verify(texts: pa.Array, applies: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for _, spans in _ordered_spans(texts, applies, rules)]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return _replaced(_with_candidates(docs, rules), docs.columns, "secret_spans", verify(F.col("row.text").cast("string"), "applies"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace every secret in ``text`` by ``[secret]``; overlapping ones count as one. Columns stay as they are."""
    @F.arrow_udf("string")
    def mask(texts: pa.Array, applies: pa.Array) -> pa.Array:
        out = []
        for text, spans in _ordered_spans(texts, applies, rules):
            kept, at = [], 0
            for _, start, end in spans:
                if start >= at:
                    kept += [text[at:start], "[secret]"]
                at = max(at, end)
            out.append("".join([*kept, text[at:]]) if spans else text)
        return pa.array(out, pa.string())

    return _replaced(_with_candidates(docs, rules), docs.columns, "text", mask(F.col("row.text").cast("string"), "applies"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, a digest of the base spans, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secret_spans", lambda s: s.kind.isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(line(base), 256).alias("base_sha256"), line(F.col("secret_spans")).alias("spans"))
