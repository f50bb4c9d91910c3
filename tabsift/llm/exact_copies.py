"""Exact duplicates through an extendible-hash index on shared files.

The index lists each document under the hash of its text. Its directory has one
entry for every value of the hash's first bits and doubles until no bucket holds
more than its share of distinct hashes; buckets that need fewer bits serve
several entries. Each bucket's owner finds the hashes that several documents
share. Only those chains fetch their texts, which are compared byte by byte, so
documents whose hashes merely collide stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.session import scratch_path
from tabsift.sources.tables import read_table

#: Distinct hashes that a bucket may hold before it splits, and the most bits of the directory.
BUCKET_KEYS, MOST_BITS = 100_000, 16


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit key."""
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def split_directory(counts: dict[int, int], bits: int, most: int) -> dict[int, tuple[int, int]]:
    """Bucket ``(depth, prefix)`` of every directory entry, given the keys below each ``bits``-bit entry.

    A bucket splits in two while it holds more than ``most`` keys.
    """
    buckets, open_ = {}, [(0, 0)]
    while open_:
        depth, prefix = open_.pop()
        entries = range(prefix << (bits - depth), (prefix + 1) << (bits - depth))
        if depth == bits or sum(counts.get(x, 0) for x in entries) <= most:
            buckets.update(dict.fromkeys(entries, (depth, prefix)))
        else:
            open_ += [(depth + 1, 2 * prefix), (depth + 1, 2 * prefix + 1)]
    return buckets


def write_hash_index(docs: DataFrame, path: str, bucket_keys: int = BUCKET_KEYS) -> None:
    """Write ``doc_id, key, text_sha256`` of all rows to a new folder, one subfolder for each bucket of the directory."""
    spark = docs.sparkSession
    keys = docs.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    n = keys.agg(F.approx_count_distinct("key")).first()[0]
    bits = min(MOST_BITS, (4 * n // bucket_keys).bit_length())
    counts = {r[0]: r[1] for r in keys.select("key").distinct().groupBy(_prefix(bits)).count().collect()} if bits else {}  # at most 2**bits rows
    directory = split_directory(counts, bits, bucket_keys)
    entries = spark.createDataFrame([(e, f"{d}-{p}") for e, (d, p) in directory.items()], "entry long, bucket string")
    keys.withColumn("entry", _prefix(bits)).join(F.broadcast(entries), "entry").drop("entry").write.partitionBy("bucket").parquet(path)


def exact_copies(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Group rows of equal text; the largest ``doc_id`` of a group stays.

    Reads ``doc_id`` and ``text`` alone and returns, per row, ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. A NULL text counts as
    empty. A NULL ``doc_id`` stays only if its whole group has none. ``key`` is the
    64-bit hash of ``text`` to index by; the result doesn't depend on it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text") if key is None else key)
    path = scratch_path(spark, "hash-index")
    write_hash_index(texts, path)

    index = spark.read.schema("doc_id long, key long, text_sha256 string, bucket string").parquet(path)  # an empty table leaves no files
    chains = index.groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    pages = scratch_path(spark, "chained-texts")
    texts.join(chains, "key", "left_semi").select("doc_id", "key", "text").write.parquet(pages)
    chained = spark.read.parquet(pages)

    single = index.join(chains, "key", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    groups = chained.groupBy("text").agg(F.min("key").alias("key"), F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # joined on the key as well, the groups are shuffled anew, and adaptive execution can split a group of very many copies
    copies = chained.join(groups, ["key", "text"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.sha2("text", 256).alias("text_sha256"))
    return single.union(copies)


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_copies(read_table(spark, data_dir, "documents"))
