"""How filters overlap: what each one removes alone, and in any order with the others.

A document that fails some of five filters survives exactly those subsets of the
filters that hold none of them. Its 32-bit word has one bit for each subset that it
survives. Positional counts of these words, summed in Spark, say how many documents
survive every subset; the effect of each filter in each order follows from them
without another look at the documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.session import stored
from tabsift.sources.tables import read_table

#: The filters in bit order. A document fails A: under 100 words; B: under 80 % distinct words; C: over 10 % capital
#: letters A-Z; D: a sign of ``#$%&*|``; E: the text of a smaller ``doc_id``.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: Entry ``f`` is the word of a document that fails the filters ``f`` (a bit mask).
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & f) for f in range(SUBSETS)], np.uint32)

_CAPITALS, _SIGNS = bytes(range(65, 91)), re.compile(rb"[#$%&*|]")


def text_failures(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as a bit mask."""
    words = text.split()  # at space, \t, \n, \v, \f and \r
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * len(text.decode())) << 2 | (_SIGNS.search(text) is not None) << 3)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Carry-save adders turn three words of one weight into a sum of that weight and
    a carry of twice the weight, for all 32 positions at once, until one word of
    each weight is left.
    """
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 1:
            n = max(len(words) // 3, 1)
            a, b, rest = words[:n], words[n : 2 * n], words[2 * n :]
            c, rest = (rest[:n], rest[n:]) if len(rest) >= n else (np.uint32(0), rest)
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, rest])
        counts += weight * (words[0] >> np.arange(SUBSETS, dtype=np.uint32) & np.uint32(1)).astype(np.int64)
        words, weight = np.concatenate([words[:0], *carries]), 2 * weight
    return counts


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id, part, fails`` of every row, filter E included."""
    @F.arrow_udf("fails int, digest binary")
    def judge(texts: pa.Array) -> pa.Array:
        fails, digests = [], []
        for at in range(0, len(texts), 256):
            for text in texts.slice(at, 256).cast(pa.binary()).to_pylist():
                fails.append(text_failures(text or b""))
                digests.append(hashlib.sha256(text or b"").digest())
        return pa.StructArray.from_arrays([pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], ["fails", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       judge(F.col("text").cast("string")).alias("j")).select("doc_id", "part", "j.*")
    rows = stored(rows, "judged-texts")
    # joined on the id as well, the rows of one text spread over all tasks
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("fails") + F.when(repeats, 16).otherwise(0)).alias("fails"))


def subset_survivors(judged: DataFrame) -> DataFrame:
    """Per part and subset of filters: the surviving documents, all of them and those labelled ``good`` and ``toxic``.

    ``judged`` has ``part``, ``fails`` (a bit mask) and the booleans ``good`` and ``toxic``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = SURVIVAL_WORDS[batch["fails"].to_numpy()]
            parts = batch["part"].dictionary_encode()
            codes = parts.indices.to_numpy()
            good, toxic = (batch[x].to_numpy(zero_copy_only=False) for x in ("good", "toxic"))
            for code, part in enumerate(parts.dictionary.to_pylist()):
                own = codes == code
                yield pa.RecordBatch.from_pydict({
                    "part": [part] * SUBSETS, "subset": pa.array(range(SUBSETS), pa.int32()), "n": positional_counts(words[own]),
                    "n_good": positional_counts(words[own & good]), "n_toxic": positional_counts(words[own & toxic])})

    counted = judged.select("part", "fails", "good", "toxic").mapInArrow(count, "part string, subset int, n long, n_good long, n_toxic long")
    return counted.groupBy("part", "subset").agg(*(F.sum(x).alias(x) for x in ("n", "n_good", "n_toxic")))


def order_effects(part: str, survivors: pd.DataFrame) -> pd.DataFrame:
    """One row for each order of the filters and step in it, from the survivors of every subset (in order)."""
    n, good, toxic = (survivors[x].to_numpy() for x in ("n", "n_good", "n_toxic"))
    rows, everything = [], SUBSETS - 1
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, own in enumerate(order, start=1):
            after = before | 1 << own
            removed = n[before] - n[after]
            rows.append((part, "".join(FILTERS[x] for x in order), step, n[after], removed, n[0] - n[1 << own] - removed,
                         n[everything ^ 1 << own] - n[everything], good[before] - good[after], toxic[before] - toxic[after], own))
            before = after
    out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "own"])
    out["shapley"] = out.groupby("own")["removed"].transform("sum")
    assert len(out) == factorial(len(FILTERS)) * len(FILTERS)
    return out.drop(columns="own")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the five filters in all 120 orders and report each step, per value of ``lang``.

    Reads ``doc_id``, ``text`` and ``lang`` of the documents, and ``doc_id``,
    ``quality`` and ``toxic`` of the labels. A step's filter is the letter of
    ``filter_order`` at that place. ``kept`` documents are left after it and
    ``removed`` ones fall to it, among them ``good_lost`` (labelled quality 1) and
    ``toxic_lost`` (labelled toxic 1); ``redundant`` ones fail it too but fell
    earlier; ``unique_fails`` fail no other filter; ``shapley`` sums what the filter
    removes over all orders.

    A NULL text is empty, and a NULL ``lang`` is the part ``''``. Rows without a
    ``doc_id`` have no labels and are no copies, nor do they make others copies;
    of rows that share one, none is the other's copy. Of several labels of one
    document any will do. An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    judged = _judged(docs).join(marks, "doc_id", "left").select("part", "fails", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))

    def effects(key: tuple, survivors: pd.DataFrame) -> pd.DataFrame:
        return order_effects(key[0], survivors.sort_values("subset"))

    return subset_survivors(judged).groupBy("part").applyInPandas(
        effects, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                 "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five quality filters overlap on all documents, per language and order of the filters."""
    return filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
