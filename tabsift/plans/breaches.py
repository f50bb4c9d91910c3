"""Leaked-digest lists as Bloom filters, and credential records checked against them.

A Bloom filter over all leaked digests is a fixed-size table (at most
``num_bits / 64`` words) that answers "might this digest be leaked?" without
the lists themselves; the exact answer is a join with the normalized lists.
The audit job measures how far apart the two are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.text import normalized_digest
from tabsift.operators import bloom as BF
from tabsift.operators import recovery as R
from tabsift.plans.credentials import dump_lines
from tabsift.sources import dumps
from tabsift.sources.tables import read_table

#: Filter size for the customer semi-join.
CUSTOMER_FILTER_BITS = 65_536
CUSTOMER_SEGMENT = "BUILDING"


def breach_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """``element, list_name``: valid leaked digests, trimmed and lower-cased."""
    raw = read_table(spark, data_dir, "breached_digests")
    return raw.select(normalized_digest(F.col("digest")).alias("element"), "list_name").where(
        F.col("element").isNotNull())


def build_breach_filter(spark: SparkSession, data_dir: str, num_bits: int = BF.BREACH_FILTER_BITS) -> DataFrame:
    return BF.build(breach_elements(spark, data_dir), F.col("element"), num_bits)


def list_filters(spark: SparkSession, data_dir: str, num_bits: int = BF.BREACH_FILTER_BITS) -> DataFrame:
    """One filter per leak list: ``list_name, num_bits, word_idx, word``."""
    return BF.build(breach_elements(spark, data_dir), F.col("element"), num_bits, keys=["list_name"])


def merge_breach_filters(spark: SparkSession, data_dir: str, num_bits: int = BF.BREACH_FILTER_BITS) -> DataFrame:
    return BF.merge(list_filters(spark, data_dir, num_bits))


def write_filter(filt: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = filt.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential records (one per dump and id) with a digest."""
    recs = R.records(dumps.parse_records(dump_lines(spark, data_dir)))
    return recs.where(F.col("digest").isNotNull()).select("dump", "id", "digest")


def _record_element():
    return F.lower(F.regexp_replace(F.col("digest"), r"^\s+|\s+$", ""))


def probe_records_against_breaches(spark: SparkSession, data_dir: str,
                                   num_bits: int = BF.BREACH_FILTER_BITS) -> DataFrame:
    filt = build_breach_filter(spark, data_dir, num_bits)
    probed = BF.probe(dump_records(spark, data_dir), _record_element(), filt, num_bits, "might_be_breached")
    return probed.select("dump", "id", "digest", "might_be_breached")


def breached_records_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose digest is in some list, with the number of lists holding it.

    The lists are reduced to one row per element first, so a digest listed
    many times joins as one row.
    """
    per_element = breach_elements(spark, data_dir).groupBy("element").agg(
        F.count_distinct("list_name").alias("n_lists"))
    recs = dump_records(spark, data_dir).withColumn("element", _record_element())
    return recs.join(per_element, "element").select("dump", "id", "digest", "n_lists")


def first_seen_digests(spark: SparkSession, data_dir: str, num_bits: int = BF.BREACH_FILTER_BITS) -> DataFrame:
    """Lines in arrival order, marked when their digest reaches a clear filter bit."""
    lines = dumps.parse_records(dump_lines(spark, data_dir), keep=["line_id", "arrived_at"]).where(
        F.col("digest").isNotNull())
    marked = BF.first_seen(lines, F.col("digest"), ["arrived_at", "line_id"], num_bits)
    return marked.select("line_id", "digest", "is_new")


def bloom_false_positive_audit(spark: SparkSession, data_dir: str, num_bits: int = BF.BREACH_FILTER_BITS) -> DataFrame:
    """One row comparing the filter's answers with the exact match.

    Probed records (with their exact verdict) and leaked elements are stacked
    and counted in one aggregation.
    """
    exact = breached_records_exact(spark, data_dir).select("dump", "id", F.lit(True).alias("listed"))
    probed = probe_records_against_breaches(spark, data_dir, num_bits).join(exact, ["dump", "id"], "left")
    rec_rows = probed.select(F.lit(None).cast("string").alias("element"), F.lit(True).alias("is_record"),
                             "might_be_breached", F.coalesce("listed", F.lit(False)).alias("listed"))
    elem_rows = breach_elements(spark, data_dir).select(
        "element", F.lit(False).alias("is_record"), F.lit(None).cast("boolean").alias("might_be_breached"),
        F.lit(None).cast("boolean").alias("listed"))
    counts = rec_rows.unionByName(elem_rows).agg(
        F.count_distinct("element").alias("n_elements"),
        F.count(F.when(F.col("is_record"), 1)).alias("n_records"),
        F.count(F.when(F.col("listed"), 1)).alias("n_listed"),
        F.count(F.when(F.col("might_be_breached"), 1)).alias("n_flagged"))
    fp = F.col("n_flagged") - F.col("n_listed")
    negatives = F.col("n_records") - F.col("n_listed")
    return counts.select(
        F.col("n_elements").cast("long"), F.lit(num_bits).cast("long").alias("num_bits"),
        F.col("n_records").cast("long"), F.col("n_listed").cast("long"), F.col("n_flagged").cast("long"),
        fp.cast("long").alias("n_false_positive"),
        F.when(negatives != 0, fp / negatives).cast("double").alias("fp_rate"))


def orders_customer_semijoin_bloom(spark: SparkSession, data_dir: str,
                                   num_bits: int = CUSTOMER_FILTER_BITS) -> DataFrame:
    """Orders whose customer may be in the segment, by a small filter of its customers."""
    cust = read_table(spark, data_dir, "customer").where(F.col("c_mktsegment") == CUSTOMER_SEGMENT)
    filt = BF.build(cust, F.col("c_custkey").cast("string"), num_bits)
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    probed = BF.probe(orders, F.col("o_custkey").cast("string"), filt, num_bits, "might_match")
    return probed.select("o_orderkey", "might_match")
