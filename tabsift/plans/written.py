"""Jobs that store their result and return it as stored.

Each writes to a new path below the checkpoint root. Indexes and filters are
versioned tables: a later version replaces an earlier one for all readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators.inclusion import report_lines
from tabsift.plans import breaches, credentials, csv_profiling, profiling, segments, transfers
from tabsift.session import scratch_path, stored
from tabsift.sources import delimited
from tabsift.sources.tables import read_table


def order_table_inds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusion dependencies of the order tables, as a table and as a text report."""
    pairs = stored(profiling.order_table_inds(spark, data_dir), "order-table-inds")
    profiling.write_report(report_lines(pairs), scratch_path(spark, "order-table-report"))
    return pairs


def order_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text report of the order tables' inclusion dependencies, read back line by line."""
    path = scratch_path(spark, "order-table-report")
    profiling.write_report(profiling.order_table_ind_lines(spark, data_dir), path)
    return spark.read.text(path).select(F.substring_index("value", " < ", 1).alias("dependent"), F.col("value").alias("line"))


def csv_folder_inds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusion dependencies of every folder of the file table, with a text report per folder."""
    pairs = stored(csv_profiling.csv_folder_inds(spark, data_dir), "folder-inds")
    csv_profiling.write_folder_reports(pairs, scratch_path(spark, "folder-reports"))
    return pairs


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of lines whose field count differs from their header's."""
    return stored(delimited.ragged_lines(csv_profiling.read_sources(spark, data_dir)), "ragged-rows")


def segment_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bitmap index of all segments as a versioned table."""
    table = scratch_path(spark, "segment-bitmaps")
    segments.write_bitmaps(segments.segment_bitmaps(spark, data_dir), table)
    return segments.read_bitmaps(spark, table)


def changed_segment_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index after the change log, with the ignored changes in a table of their own."""
    table = scratch_path(spark, "segment-bitmaps")
    segments.write_bitmaps(segments.segment_bitmaps(spark, data_dir), table)
    return segments.upsert_bitmaps(spark, table, read_table(spark, data_dir, "segment_changes"), scratch_path(spark, "rejected-changes"))


def breach_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One filter over all leaked digests."""
    return stored(breaches.build_breach_filter(spark, data_dir), "breach-filter")


def merged_breach_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters of all leak lists, and their union."""
    path = scratch_path(spark, "list-filters")
    breaches.write_filter(breaches.list_filters(spark, data_dir), path, ["list_name"])
    return stored(breaches.BF.merge(spark.read.parquet(path)), "breach-filter")


def payload_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payloads in chunks that fit the sink's record size."""
    return stored(transfers.chunk_payloads(spark, data_dir), "payload-chunks")


def reassembled_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassembled transfers; complete payloads and unfinished transfers are also stored apart."""
    found = stored(transfers.reassemble_payload_chunks(spark, data_dir), "transfers")
    transfers.write_reassembled(found, scratch_path(spark, "complete-payloads"), scratch_path(spark, "unfinished-transfers"))
    return found


def hint_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup table of hint digests, one folder for each alphabet."""
    path = scratch_path(spark, "hint-candidates")
    found = credentials.hint_candidate_digests(spark, data_dir)
    credentials.write_hint_candidates(found, path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def quarantined_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of dump lines that cannot become records."""
    return stored(credentials.quarantine_dump_lines(spark, data_dir), "quarantined-lines")


def recovered_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results of the credential audit."""
    return stored(credentials.recover_hashed_dumps(spark, data_dir), "recovered-records")
