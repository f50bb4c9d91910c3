"""Personal identifiers in texts: fixed formats, and others that occur where those do.

Identifiers of known formats are the seeds. The words around them are patterns;
a pattern earns trust when most of what it surrounds are trusted instances, and
an instance when trusted patterns surround it. Spark scores this bipartite graph
a few times over. Identifier-like words, groups of digits and spelled-out addresses
that trusted patterns surround are then reported as further instances of the seeds' kind.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.session import scratch_path
from tabsift.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting at the first digit of a run only gives the same matches and keeps long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Words with a digit or a sign inside may be identifiers, and so may neighbouring groups of digits or "x at y dot z".
_SIGN = re.compile(r"[0-9#$%&*+/=@\\^_|~]|(?<=\w)[.:](?=\w)")
_WORD, _NUMBER = re.compile(r"\S+"), re.compile(r"[0-9()\[\]+./-]++(?![^\s,;:!?\"'])")
_SPELLED = re.compile(r"(?<=\s)[(\[]?at[)\]]?\s++[\w-]++(?:\s++[(\[]?dot[)\]]?\s++[\w-]++)+", re.I)
_QUOTES = ".,;:!?\"'<>[]{}"
_CONTEXT = re.compile(r"[^\s.,;:!?\"'<>\[\]{}()]+")

#: Stands for a missing context word at the start or end of a text.
_EDGE = "."
#: The longest identifiers are e-mail addresses, of at most so many characters.
LONGEST = 254
_FILTER_BITS = 22

#: A pattern needs so many different seeds, and it or an instance this much trust, to count.
LEAST_SEEDS, LEAST_TRUST, ROUNDS = 5, 0.8, 3


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a run of local characters, ``@`` and a dotted domain, found from each ``@`` so that long runs stay linear."""
    past, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        left = text[past:at]
        local = len(left) - len(left.rstrip(_LOCAL))
        past = at + 1
        if domain and local:
            yield at - local, domain.end()
            past = domain.end()
        at = text.find("@", past)


def _luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of e-mail addresses, IP addresses, payment cards and phone numbers, in that order of kinds."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *x) for x in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 12 and 13 <= len(d := digits(m)) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def _before(text: str, start: int) -> str:
    """The two words before a span, in lower case and without punctuation."""
    reach, words = 64, []
    while len(words) < 3 and reach < 8 * start + 64:  # a third word shows that the second is whole
        words, reach = _CONTEXT.findall(text, max(0, start - reach), start), 8 * reach
    return " ".join([_EDGE, _EDGE, *(w[-30:].lower() for w in words[-2:])][-2:])


def _pattern(before: str, text: str, end: int) -> str | None:
    """The words before a span and the one after it; None if there is no word on either side."""
    after = _CONTEXT.search(text, end)
    return f"{before} _ {after[0][:30].lower() if after else _EDGE}" if after or before != f"{_EDGE} {_EDGE}" else None


def _bare(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without the punctuation around it; brackets stay if they enclose only a part, as in ``(555) 010``."""
    while start < end:
        word = text[start:end]
        inner = word.lstrip(_QUOTES + "(" * (word.find(")") in (-1, len(word) - 1)))
        left, bare = len(word) - len(inner), inner.rstrip(_QUOTES + ")" * ("(" not in inner))
        if len(bare) == len(word):
            break
        start, end = start + left, start + left + len(bare)
    return start, end


def _word_start(text: str, at: int) -> int:
    left = text[max(0, at - LONGEST) : at]
    return at - len(left.rsplit(None, 1)[-1]) if left and not left[-1].isspace() else at


def _blank(text: str, taken: list[tuple[int, int]]) -> str:
    """The text with NUL characters in place of some spans."""
    parts, past = [], 0
    for a, b in sorted(taken):
        parts += [text[past:a], "\0" * (b - max(a, past))]
        past = max(past, b)
    return "".join([*parts, text[past:]])


def _identifier_like(text: str, known: list[tuple[int, int]], seen: bytes) -> Iterator[tuple[int, int, str]]:
    """``(start, end, pattern)`` of what may be an identifier, overlaps no known one and has a pattern in the filter ``seen``.

    Of spans that start at the same word, the longest with such a pattern counts.
    """
    def has(key: str) -> bool:
        slot = zlib.crc32(key.encode()) & ((1 << _FILTER_BITS) - 1)
        return bool(seen[slot >> 3] >> (slot & 7) & 1)

    def longest(start: int, ends: list[int]) -> tuple[int, int, str] | None:
        for end in reversed(ends):
            a, b = _bare(text, start, end)
            if a < b <= a + LONGEST and "\0" not in free[a:b] and has(f"{(before := _before(text, a))} _") and (pattern := _pattern(before, text, b)) and has(pattern):
                return a, b, pattern
        return None

    free = _blank(text, known)
    spelled = [x for m in _SPELLED.finditer(free) if (x := longest(_word_start(free, len(free[max(0, m.start() - LONGEST) : m.start()].rstrip()) + max(0, m.start() - LONGEST)), [m.end()]))]
    yield from spelled
    free = _blank(text, known + [x[:2] for x in spelled])
    past = 0
    while m := _SIGN.search(free, past):
        start = max(past, _word_start(free, m.start()))
        ends = [_WORD.match(free, m.start()).end()]
        past = ends[0]
        if (number := _NUMBER.match(free, start)) and has(f"{_before(text, _bare(text, start, number.end())[0])} _"):
            while (next_word := _WORD.search(free, ends[-1])) and next_word.start() < start + LONGEST and (number := _NUMBER.match(free, next_word.start())):
                ends.append(number.end())
        if found := longest(start, ends):
            yield found
            past = max(past, found[1])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("pattern", pa.string())]))


def _occurrences(texts: pa.Array, seen: bytes = b"") -> pa.Array:
    """Known formats (with their kind) and, given a filter of patterns, identifier-like spans (without one) of each text."""
    out = []
    for text in texts.to_pylist():
        text = text or ""
        known = known_formats(text)
        spans = [(k, a, b, _pattern(_before(text, a), text, b)) for k, a, b in known]
        if seen:
            spans += [(None, *x) for x in _identifier_like(text, [x[1:] for x in known], seen)]
        out.append([{"kind": k, "start": a, "end": b, "value": text[a:b], "pattern": p} for k, a, b, p in spans])
    return pa.array(out, _SPANS)


_SPANS_SQL = "array<struct<kind:string,start:int,end:int,value:string,pattern:string>>"


def _pattern_filter(texts: DataFrame) -> bytes:
    """A bit for the hash of every pattern with enough seeds, and of its words before the span; empty if there is none.

    Its size is fixed. Patterns that share a bit only let more spans through to the exact join.
    """
    seeds = texts.select(F.inline(F.arrow_udf(lambda x: _occurrences(x), _SPANS_SQL)("text"))).where("pattern IS NOT NULL")
    patterns = seeds.select("pattern", "value").distinct().groupBy("pattern").count().where(F.col("count") >= LEAST_SEEDS)
    keys = patterns.select(F.explode(F.array("pattern", F.regexp_replace("pattern", r" \S+$", ""))).alias("key"))
    slots = keys.select(F.crc32("key").bitwiseAND((1 << _FILTER_BITS) - 1).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).collect()
    bits = np.zeros(1 << _FILTER_BITS - 6, "<i8")
    for r in words:
        bits[r["at"]] = r["bits"]
    return bits.tobytes() if words else b""


def trusted_patterns(occurrences: DataFrame) -> DataFrame:
    """Score patterns over ``(pattern, value, kind)`` and return the trusted ones as ``(pattern, kind, trust)``.

    Seeds have trust 1. A pattern's trust is the mean trust of its distinct
    values; another value's trust is the mean of its patterns'.
    """
    edges = occurrences.where("pattern IS NOT NULL").groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    seeds = edges.groupBy("pattern").agg(F.count("kind").alias("seeds"), F.mode("kind", True).alias("pattern_kind"))
    edges = edges.join(seeds.where(F.col("seeds") >= LEAST_SEEDS), "pattern").checkpoint()
    values = edges.select("value", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0).alias("trust")).distinct()
    for _ in range(ROUNDS):
        patterns = edges.join(values, "value").groupBy("pattern", "pattern_kind").agg(F.avg("trust").alias("trust"))
        values = edges.join(patterns.select("pattern", "trust"), "pattern").groupBy("value").agg(
            F.when(F.count("kind") > 0, 1.0).otherwise(F.avg("trust")).alias("trust"))
    return patterns.where(F.col("trust") >= LEAST_TRUST).select("pattern", F.col("pattern_kind").alias("kind"), "trust")


def personal_data(docs: DataFrame) -> DataFrame:
    """All identifiers of every text: ``doc_id``, ``known`` and ``learned``, arrays of ``(kind, start, end)`` in code points.

    Reads ``doc_id`` and ``text`` alone. ``known`` spans have fixed formats;
    ``learned`` ones never overlap them. Both are ordered by kind, then start. A
    NULL or empty text has none; rows with a NULL or repeated ``doc_id`` stay apart.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "identifiers")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seen = _pattern_filter(docs)
    found = docs.select("doc_id", F.arrow_udf(lambda x: _occurrences(x, seen), _SPANS_SQL)("text").alias("spans"))
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path)
    each = found.select("row", F.inline("spans"))
    patterns = trusted_patterns(each.select("pattern", "value", "kind"))
    learned = each.where("kind IS NULL").drop("kind").join(patterns, "pattern").groupBy("row").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("learned"))  # at most the spans of one text
    span = lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))
    known = F.transform(F.filter("spans", lambda s: s.kind.isNotNull()), span)
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s.kind) * (1 << 32) + s.start
    ordered = F.array_sort("learned", lambda a, b: F.signum(place(a) - place(b)).cast("int"))
    return found.join(learned, "row", "left").select("doc_id", known.alias("known"), F.coalesce(ordered, F.array()).alias("learned"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: how many of each known format, a digest of their spans, and all spans."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    start = lambda a, b: F.signum(a.start - b.start).cast("int")
    of = lambda kind: F.array_sort(F.filter(F.concat("known", "learned"), lambda s: s.kind == kind), start)
    by_kind = F.flatten(F.array(*map(of, KINDS)))
    return found.select("doc_id", *map(count, KINDS), F.sha2(line(F.col("known")), 256).alias("base_sha256"), line(by_kind).alias("spans"))
