"""Text quality scores learned from trusted good texts and unlabelled ones.

Labels of bad texts are scarce and one-sided, so the classifier doesn't learn
from them: it minimises the non-negative unbiased risk of positive-unlabelled
learning. The share of good texts that this needs is estimated from labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.hashing import text_slices, word_hashes
from tabsift.session import stored
from tabsift.sources.tables import read_table

#: Most labelled good texts that a fit takes, and the most passes over all texts' features.
MOST_SAMPLES, MOST_STEPS = 20_000, 25

_MARKS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"|<>{}[]\\/", b"#$%&*+=@^_`~", b"\n\r\t\v\f", b" ")


_CLASS = np.full(256, len(_MARKS))
for _k, _marks in enumerate(_MARKS):
    _CLASS[list(_marks)] = _k


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of characters, of words that repeat the one before or the one before that, and lengths."""
    out, kinds = [np.zeros((0, len(_MARKS) + 4))], len(_MARKS) + 1
    for _, data, offsets in text_slices(texts):
        size = np.diff(offsets)
        text = np.repeat(np.arange(len(size)) * kinds, size)
        shares = np.bincount(text + _CLASS[data], minlength=len(size) * kinds).reshape(-1, kinds)[:, :-1] / np.maximum(size, 1)[:, None]
        words, first = word_hashes(data, offsets, lower=True)
        n = np.diff(first)
        columns = [shares]
        for back in (1, 2):
            again = np.zeros(len(words), bool)
            again[back:] = words[back:] == words[:-back]
            for k in range(back):  # the words before belong to another text
                again[first[:-1][n > k] + k] = False
            columns.append(np.diff(np.r_[0, np.cumsum(again)][first]) / np.maximum(n, 1))
        columns += [size / np.maximum(n, 1) / 100, np.log1p(n) / 100]
        out.append(np.sqrt(np.column_stack(columns)))
    return np.concatenate(out)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of :func:`text_features`."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance that each text is good."""
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def _summed(features: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``of(rows)``, a vector of ``size``, over all rows of the table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += of(np.asarray(batch["features"].flatten()).reshape(len(batch), -1))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total)], ["at", "value"])

    sums = features.select("features").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size)
    for row in sums.collect():
        out[row.at] = row.value
    return out


def fit_positive_unlabelled(good: np.ndarray, unlabelled: DataFrame, prior: float, steps: int = MOST_STEPS) -> QualityModel:
    """Minimise ``prior * E_good[l(+)] + max(0, E_unlabelled[l(-)] - prior * E_good[l(-)])`` with the logistic loss.

    ``unlabelled`` has ``features`` of every text; each step sums its loss, gradient
    and curvature in Spark. A step is halved while it would raise the risk or bring
    the second term below zero, which only overfitting can do.
    """
    width = good.shape[1]
    sums = _summed(unlabelled, lambda x: np.r_[len(x), x.sum(0), (x * x).sum(0)], 2 * width + 1)
    n, centre = sums[0], sums[1 : width + 1] / sums[0]
    scale = np.maximum(np.sqrt(np.maximum(sums[width + 1 :] / n - centre**2, 0)), 1e-3)
    prepare = lambda x: np.c_[np.ones(len(x)), np.clip((x - centre) / scale, -8, 8)]
    p, shrink = prepare(good), 1e-4 * np.r_[0, np.ones(width)]

    def at(w: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """The risk, its second term, the gradient and the curvature."""
        def parts(x: np.ndarray) -> np.ndarray:
            u = prepare(x)
            z = u @ w
            s = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            return np.r_[np.logaddexp(0, z).sum(), s @ u, ((s * (1 - s))[:, None] * u).T.dot(u).ravel()]

        sums, z = _summed(unlabelled, parts, 1 + len(w) + len(w) ** 2) / n, p @ w
        bad = sums[0] - prior * np.logaddexp(0, z).mean()
        # with this loss, l(+) - l(-) is linear, so the risk is convex
        gradient = sums[1 : len(w) + 1] - prior * p.mean(0) + shrink * w
        return prior * np.logaddexp(0, -z).mean() + max(0.0, bad) + shrink @ w**2 / 2, bad, gradient, sums[len(w) + 1 :].reshape(len(w), -1)

    w = np.zeros(width + 1)
    risk, _, gradient, curvature = at(w)
    move = None
    for _ in range(steps):
        if move is None:
            move = np.linalg.solve(curvature + np.diag(shrink + 1e-9), gradient)
        new = at(w - move)
        if new[0] > risk or new[1] < 0:
            move = move / 2
        else:
            done = risk - new[0] < 1e-7
            w, (risk, _, gradient, curvature), move = w - move, new, None
            if done:
                break
    return QualityModel(centre, scale, w)


def train_quality_model(docs: DataFrame, labels: DataFrame, most: int = MOST_SAMPLES) -> QualityModel:
    """Fit on all texts as unlabelled ones, and on at most ``most`` labelled good, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); NULL labels count for
    nothing. The share of good texts is that among the labels. With no good text
    to learn from, every text scores 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch["text"])
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "features"])

    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
    prior = labels.agg(F.avg(F.col("good").cast("double"))).first()[0]
    features = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, features array<double>"), "text-features")
    chosen = labels.where("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    good = np.array([r.features for r in features.join(F.broadcast(chosen), "doc_id").select("features").collect()], np.float64)
    if not len(good):
        return QualityModel(np.zeros(len(_MARKS) + 4), np.ones(len(_MARKS) + 4), np.zeros(len(_MARKS) + 5))
    return fit_positive_unlabelled(good[np.lexsort(good.T)], features, prior)


def add_quality_score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add column ``name`` (replacing one of that name): the chance that ``text`` is good. NULL and empty texts get one too."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)))

    return docs.withColumn(name, score(F.col("text").cast("string")))


#: Texts scored at least so high are kept.
LEAST_SCORE = 0.7


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for measuring the model: a fixed quarter of all ids."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = add_quality_score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
