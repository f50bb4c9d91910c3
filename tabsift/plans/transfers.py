"""Jobs that ship large payloads through a sink with a record-size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators import payloads as P
from tabsift.sources.tables import read_table


def chunk_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload as rows of at most 10,024 bytes."""
    return P.chunk(read_table(spark, data_dir, "payloads"), "payload_id", "payload")


def write_chunks(chunks: DataFrame, path: str) -> None:
    chunks.write.mode("errorifexists").parquet(path)


def reassemble_payload_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.reassemble(read_table(spark, data_dir, "payload_chunks"))


def write_reassembled(result: DataFrame, complete_path: str, incomplete_path: str) -> None:
    """Complete payloads to one table, ids of incomplete transfers to another."""
    result.where("complete").select("payload_id", "n_chunks", "payload").write.mode("errorifexists").parquet(
        complete_path)
    result.where(~F.col("complete")).select("payload_id", "n_received").write.mode("errorifexists").parquet(
        incomplete_path)


def transfer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.gaps(read_table(spark, data_dir, "payload_chunks"))


def payload_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.roundtrip(read_table(spark, data_dir, "payloads"), "payload_id", "payload")


def chunk_documents_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts as UTF-8 bytes, in chunks of at most 10,024 bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.encode("text", "UTF-8").alias("payload"))
    return P.chunk(docs, "doc_id", "payload")


# Reference SQL (DuckDB) ---------------------------------------------------

#: Every non-NULL payload restores exactly, in ceil(bytes / 10,024) chunks.
PAYLOAD_ROUNDTRIP_SQL = (
    "SELECT payload_id, CAST(ceil(octet_length(payload) / 10024.0) AS INTEGER) AS n_chunks, "
    "true AS restored_equal FROM payloads WHERE payload IS NOT NULL"
)

#: Missing, conflicting and out-of-range indexes and stated counts of incomplete transfers.
TRANSFER_GAPS_SQL = """
WITH once AS (SELECT DISTINCT payload_id, chunk_idx, n_chunks, chunk FROM payload_chunks),
per_idx AS (
  SELECT payload_id, chunk_idx, count(DISTINCT chunk) AS versions FROM once GROUP BY payload_id, chunk_idx
),
stated AS (
  SELECT payload_id, list_sort(list_distinct(list(n_chunks))) AS stated_counts, max(n_chunks) AS k
  FROM once GROUP BY payload_id
),
recv AS (
  SELECT payload_id, list_sort(list(chunk_idx)) AS received,
         coalesce(list_sort(list(chunk_idx) FILTER (WHERE versions > 1)), []) AS conflicting
  FROM per_idx GROUP BY payload_id
),
status AS (
  SELECT s.payload_id, s.k, s.stated_counts, r.received, r.conflicting,
         (len(s.stated_counts) = 1 AND s.k >= 1 AND len(r.received) = s.k AND list_min(r.received) = 0
          AND list_max(r.received) = s.k - 1 AND len(r.conflicting) = 0) AS complete
  FROM stated s JOIN recv r USING (payload_id)
)
SELECT payload_id,
       CAST(CASE WHEN k >= 1 THEN list_filter(range(0, k), lambda x: NOT list_contains(received, x)) ELSE [] END
            AS INTEGER[]) AS missing,
       CAST(conflicting AS INTEGER[]) AS conflicting,
       CAST(list_filter(received, lambda x: x < 0 OR x >= k) AS INTEGER[]) AS out_of_range,
       CAST(stated_counts AS INTEGER[]) AS stated_counts
FROM status WHERE NOT complete
"""
