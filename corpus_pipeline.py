"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
works on what the step before kept; all but the last return the columns of the
documents table. ``run`` applies them all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.encoding import vocabulary_file
from tabsift.llm.exact_copies import exact_copies
from tabsift.llm.packing import pack_documents
from tabsift.llm.quality import LEAST_SCORE, add_quality_score, held_out, train_quality_model
from tabsift.llm.secret_scan import mask_secrets
from tabsift.llm.similar_sets import similar_documents
from tabsift.operators.joins import broadcast_if_small
from tabsift.session import scratch_path, stored
from tabsift.sources.tables import read_table


def _new_name(docs: DataFrame) -> str:
    """A column name that the documents don't have: it is longer than all of theirs."""
    return "_" * (1 + max(map(len, docs.columns)))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the quality classifier rejects. A NULL text is scored as an empty one; equal texts stay or go together."""
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    score = _new_name(docs)
    return add_quality_score(docs, model, score).where(F.col(score) >= LEAST_SCORE).drop(score)


def _keep_one(docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame], group: str, last: bool) -> DataFrame:
    """Keep the row with the first or last ``doc_id`` of each group, preferring filled ones.

    Rows are told apart by a key of their own, since a ``doc_id`` may be missing or repeated.
    """
    key = _new_name(docs)
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = find_groups(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), F.col(group).alias("group"))
    groups = stored(groups.join(keyed.select(key, "doc_id"), key), "groups")
    place = F.struct(F.col("doc_id").isNotNull() if last else F.col("doc_id").isNull(), "doc_id", key)
    kept = groups.groupBy("group").agg((F.max if last else F.min)(place)[key].alias("kept"), F.count("*").alias("size")).where("size > 1")
    dropped = stored(groups.join(kept, "group").where(F.col(key) != F.col("kept")).select(key), "dropped-keys")
    return keyed.join(broadcast_if_small(dropped), key, "left_anti").drop(key)  # so the texts need no shuffle


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; NULL and empty texts are one group."""
    return _keep_one(docs, exact_copies, "keep_id", last=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts. NULL texts and those without words are like no other and stay."""
    similar = lambda keyed: similar_documents(keyed, batch_shingles=1 << 19)  # workers of earlier stages still hold memory
    return _keep_one(docs, similar, "component_id", last=False)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; no document is dropped, and a NULL text stays NULL."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the token ids of all remaining texts in training sequences of 2048 ids; a NULL or empty text has its end id only."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"), remembered=200_000)  # workers serve the other stages too


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
