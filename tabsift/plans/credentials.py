"""Audits of credential dumps: can unsalted digests of low-entropy passwords be reversed?

The jobs read raw dump lines, type them, quarantine what cannot be read,
reverse the hint digests, search the residual alphabets and report each
record's plaintext and status. See ``tabsift.operators.recovery`` for the
method and its cost model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators import recovery as R
from tabsift.operators.candidates import hint_lookup, power
from tabsift.operators.ranking import global_index, running_total
from tabsift.operators.stores import append_batch, read_release, read_store, write_release
from tabsift.session import scratch_path, stored
from tabsift.sources import dumps
from tabsift.sources.tables import read_table

#: Records per batch when recovering batch by batch.
BATCH_SIZE = 50


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def parse_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records, one per well-formed data line."""
    return dumps.parse_records(dump_lines(spark, data_dir))


def quarantine_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot become records, with the reason."""
    return dumps.quarantine(dump_lines(spark, data_dir))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def recover_records(lines: DataFrame, max_candidates: float = R.MAX_CANDIDATES) -> DataFrame:
    """Full audit of dump lines: one result row per record."""
    return R.recover(dumps.parse_records(lines), max_candidates)


def recover_hashed_dumps(spark: SparkSession, data_dir: str, max_candidates: float = R.MAX_CANDIDATES) -> DataFrame:
    return recover_records(dump_lines(spark, data_dir), max_candidates).select(*R.RESULT_COLS)


def write_audit(spark: SparkSession, data_dir: str, results_path: str, quarantine_path: str) -> None:
    """Write the audit results and the quarantined lines as tables."""
    write_table(recover_hashed_dumps(spark, data_dir), results_path)
    write_table(quarantine_dump_lines(spark, data_dir), quarantine_path)


def dump_line_counts(lines: DataFrame, results: DataFrame, quarantined: DataFrame) -> DataFrame:
    """What became of each dump's lines, a dump with only its header included.

    ``n_lines`` (without the header) is the sum of ``n_blank``, ``n_quarantined``,
    ``n_records`` and ``n_surplus``, the further lines of records that have several.
    """
    data = F.col("line_no") != 1
    counted = lines.groupBy("dump").agg(F.count_if(data).alias("n_lines"), F.count_if(data & F.col("line").rlike(r"^\s*$")).alias("n_blank"))
    records = results.groupBy("dump").agg(F.count("*").alias("n_records"), F.count_if(F.col("status") == "solved").alias("n_solved"))
    parsed = dumps.parse_records(lines).where("id IS NOT NULL").groupBy("dump").agg(F.count("*").alias("n_parsed"))
    bad = quarantined.groupBy("dump").agg(F.count("*").alias("n_quarantined"))
    out = counted.join(records, "dump", "left").join(parsed, "dump", "left").join(bad, "dump", "left").na.fill(0)
    return out.select("dump", "n_lines", "n_blank", "n_quarantined", "n_records", (F.col("n_parsed") - F.col("n_records")).alias("n_surplus"), "n_solved")


def publish_audit(spark: SparkSession, lines: DataFrame, root: str, max_candidates: float = R.MAX_CANDIDATES) -> str:
    """Publish an audit's results, quarantine and line counts as one release below ``root``."""
    results = stored(recover_records(lines, max_candidates).select(*R.RESULT_COLS), "audit-results")
    quarantined = stored(dumps.quarantine(lines), "audit-quarantine")
    return write_release(spark, {"results": results, "quarantine": quarantined, "line_counts": dump_line_counts(lines, results, quarantined)}, root)


def publish_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the audit of all dumps and return the line counts of the newest release."""
    root = scratch_path(spark, "dump-audits")
    publish_audit(spark, dump_lines(spark, data_dir), root)
    return read_release(spark, root, "line_counts")


def hint_exclusions(spark: SparkSession, data_dir: str, max_candidates: float | None = None) -> DataFrame:
    """Letters excluded by each record's hints and the residual alphabet.

    Every record is resolved unless ``max_candidates`` limits the search.
    """
    recs = R.records(parse_dump_records(spark, data_dir))
    kept = recs.where(F.col("alphabet").isNotNull() & ~F.col("pre_status").eqNullSafe("conflict"))
    kept = kept.withColumn("pre_status", F.lit(None).cast("string"))
    out = R.resolve_hints(kept, max_candidates)
    return out.select("dump", "id", "excluded", "residual", F.col("n_hints").cast("int"),
                      F.col("n_resolved").cast("int"), "complete")


def declared_alphabets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alphabets of parsed records (first of each repeated letter kept)."""
    parsed = parse_dump_records(spark, data_dir)
    alpha = dumps.distinct_letters(F.col("alphabet"))
    return parsed.where(F.col("alphabet").isNotNull() & (F.col("alphabet") != "")).select(
        alpha.alias("alphabet")).distinct()


def hint_candidate_digests(spark: SparkSession, data_dir: str, max_candidates: float = R.MAX_CANDIDATES) -> DataFrame:
    """Digests of every leave-one-out ordering of every declared alphabet."""
    return hint_lookup(declared_alphabets(spark, data_dir), max_candidates)


def write_hint_candidates(candidates: DataFrame, path: str) -> None:
    write_table(candidates, path, ["alphabet"])


def password_candidate_digests(spark: SparkSession, data_dir: str,
                               max_candidates: float | None = None) -> DataFrame:
    """All strings of the needed length over each residual the hint stage leaves.

    Spaces come from complete hint-exclusion rows with a length of at least
    1. ``max_candidates`` (off by default) skips spaces larger than it.
    """
    excl = hint_exclusions(spark, data_dir)
    recs = R.records(parse_dump_records(spark, data_dir)).select("dump", "id", "length")
    spaces = excl.where("complete").join(recs, ["dump", "id"]).where(F.col("length") >= 1).select(
        "residual", "length").distinct()
    if max_candidates is not None:
        spaces = spaces.where(power(F.length("residual"), F.col("length")) <= float(max_candidates))
    return R.password_lookup(spaces, float("inf")).select("residual", "length", "rank", "candidate", "digest")


def shared_digest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests held by two or more records, with record and dump counts."""
    recs = R.records(parse_dump_records(spark, data_dir)).where(F.col("digest").isNotNull())
    grouped = recs.groupBy("digest").agg(F.count(F.lit(1)).alias("n_records"),
                                         F.count_distinct("dump").alias("n_dumps"))
    return grouped.where(F.col("n_records") >= 2)


def recovery_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per dump and status, plus quarantined lines per dump."""
    results = recover_hashed_dumps(spark, data_dir).groupBy("dump", "status").agg(
        F.count(F.lit(1)).alias("n_records"))
    quarantined = quarantine_dump_lines(spark, data_dir).groupBy("dump").agg(
        F.count(F.lit(1)).alias("n_records")).select("dump", F.lit("quarantined").alias("status"), "n_records")
    return results.unionByName(quarantined)


def recover_in_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Results as if records were solved batch by batch in ``(dump, id)`` order.

    A record whose digest an earlier batch solved takes that plaintext without
    a search; as every record with a solvable digest is solved by its own
    search too, final values equal the batch-independent audit.
    ``solved_batch`` is the first batch holding a solved record with the same
    digest. Batch numbers come from a distributed global index, not a
    single-partition window.
    """
    results = recover_hashed_dumps(spark, data_dir)
    numbered = global_index(results, ["dump", "id"], "row_idx")
    batched = numbered.withColumn("batch", (F.col("row_idx") / batch_size).cast("int"))
    first_solved = batched.where(F.col("status") == "solved").groupBy("digest").agg(
        F.min("batch").alias("solved_batch"))
    return batched.join(first_solved, "digest", "left").select(
        "dump", "id", "plaintext", "status", "solved_batch", "batch")


def pending_after_batches(batches: DataFrame) -> DataFrame:
    """Records still waiting for a search after each batch.

    A record of batch ``b_r`` whose digest is first solved in batch ``s_r``
    stops waiting after batch ``min(b_r, s_r)``; the count after batch ``b``
    is the number of records with that value above ``b``. Counts per batch
    are aggregated first; the running total over them is distributed
    (``ranking.running_total``), not a window over one partition.
    """
    done_at = F.least(F.col("batch"), F.coalesce(F.col("solved_batch"), F.col("batch")))
    per_batch = batches.groupBy(done_at.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    all_batches = batches.select(F.col("batch").alias("b")).distinct()
    counts = all_batches.join(per_batch, "b", "left").fillna(0, ["n"])
    total = batches.count()
    running = running_total(counts, "b", "n", "retired")
    return running.select(F.col("b").cast("int").alias("batch"),
                          (F.lit(total) - F.col("retired")).cast("long").alias("n_pending"))


def recover_in_batches_report(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    return recover_in_batches(spark, data_dir, batch_size).drop("batch")


CANDIDATE_SCHEMA = "alphabet string, omitted string, candidate string, digest string"


def extend_candidate_store(spark: SparkSession, alphabets: DataFrame, store: str,
                           max_candidates: float = R.MAX_CANDIDATES) -> DataFrame:
    """Add hint candidates for the alphabets the store lacks; return the store.

    Stored alphabets are left untouched, so a rerun over the same or a larger
    input generates only what is new. New rows go into one committed batch,
    so a stopped run leaves no partial alphabet visible.
    """
    from pyspark.sql.types import _parse_datatype_string
    schema = _parse_datatype_string(CANDIDATE_SCHEMA)
    stored = read_store(spark, store, schema).select("alphabet").distinct()
    missing = alphabets.select("alphabet").distinct().join(stored, "alphabet", "left_anti")
    if missing.limit(1).count():
        append_batch(hint_lookup(missing, max_candidates), store)
    return read_store(spark, store, schema)


def extend_hint_candidates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Hint candidates kept in a store; a fresh store under the checkpoint folder by default."""
    store = store or scratch_path(spark, "hint-candidates")
    return extend_candidate_store(spark, declared_alphabets(spark, data_dir), store)


def recover_in_batches_pending(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Progress report of batch-by-batch recovery: records still waiting after each batch."""
    return pending_after_batches(recover_in_batches(spark, data_dir, batch_size))
