"""References between delimited files: repair lists for foreign keys, and composite foreign keys.

Both jobs tell columns apart by file and place, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.text import NULL_TEXT
from tabsift.operators.column_sets import FileColumns
from tabsift.operators.joins import broadcast_if_small
from tabsift.plans.csv_profiling import read_sources
from tabsift.session import stored
from tabsift.sources import delimited

#: The least share of a column's distinct values that must occur in a key column for the rest to count as errors.
MIN_COVERAGE = 0.9


def dangling_cells(cells: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Cells that break an otherwise good reference to a key column of another file in their folder.

    ``cells`` has ``folder, file_id, row_no, column_idx, column_name, value``; NULL
    values are skipped. A key column has a value, and none twice. The counts of
    shared values pick the pairs of columns to repair, and only cells of those are
    looked up in their key column.
    """
    cells = cells.where("value IS NOT NULL")
    found = FileColumns(cells)
    keys = found.columns.select(F.col("file_id").alias("ref_file"), F.col("column_idx").alias("ref_idx"), "n_filled")
    near = found.overlaps().where((F.col("dep_file") != F.col("ref_file")) & (F.col("n_common") < F.col("n_dep"))
                                  & (F.col("n_common") >= min_coverage * F.col("n_dep")))
    pairs = stored(near.join(keys, ["ref_file", "ref_idx"]).where("n_filled = n_ref").select("dep_file", "dep_idx", "ref_file", "ref_idx"), "near-references")

    pairs = broadcast_if_small(pairs)
    dep = cells.join(pairs, (F.col("file_id") == F.col("dep_file")) & (F.col("column_idx") == F.col("dep_idx"))).drop("dep_file", "dep_idx")
    key_columns = pairs.select("ref_file", "ref_idx").distinct()
    held = cells.select(F.col("file_id").alias("ref_file"), F.col("column_idx").alias("ref_idx"), F.col("column_name").alias("ref_column_name"), "value")
    held = held.join(broadcast_if_small(key_columns), ["ref_file", "ref_idx"])
    names = held.groupBy("ref_file", "ref_idx").agg(F.first("ref_column_name").alias("ref_column_name"))
    missing = dep.join(held.drop("ref_column_name"), ["ref_file", "ref_idx", "value"], "left_anti").join(names, ["ref_file", "ref_idx"])
    return missing.select("file_id", "row_no", "column_idx", "column_name", "value", F.col("ref_file").alias("ref_file_id"),
                          F.col("ref_idx").alias("ref_column_idx"), "ref_column_name")


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repair list of all folders and return it as written."""
    cells = stored(delimited.cells(read_sources(spark, data_dir)), "csv-cells")
    return stored(dangling_cells(cells), "repair-list")


def _without(pairs: Column, k: int) -> Column:
    """All subsets of a ``k``-element array that lack one element."""
    return F.array(*(F.concat(F.slice(pairs, 1, i), F.slice(pairs, i + 2, k - i - 1)) if 0 < i < k - 1 else
                     F.slice(pairs, 2, k - 1) if i == 0 else F.slice(pairs, 1, k - 1) for i in range(k)))


def _candidates(valid: DataFrame, k: int) -> DataFrame:
    """Sets of ``k`` column pairs all of whose smaller sets are in ``valid``.

    Two sets that agree in all but their last pair are joined; as columns may not
    repeat on either side, the pairs are kept in the order of the first column.
    """
    head = F.slice("pairs", 1, k - 2) if k > 2 else F.array().cast("array<struct<a:int,b:int>>")
    split = valid.select("dep_file", "ref_file", head.alias("head"), F.element_at("pairs", -1).alias("tail"))
    other = split.withColumnRenamed("tail", "next")
    joined = split.join(other, ["dep_file", "ref_file", "head"]).where(
        "tail.a < next.a AND tail.b != next.b AND NOT exists(head, p -> p.b = next.b)")
    sets = joined.select("dep_file", "ref_file", F.concat("head", F.array("tail", "next")).alias("pairs"))
    if k == 2:
        return sets
    smaller = sets.withColumn("smaller", F.explode(_without(F.col("pairs"), k)))
    known = smaller.join(valid.withColumnRenamed("pairs", "smaller"), ["dep_file", "ref_file", "smaller"], "left_semi")
    return known.groupBy("dep_file", "ref_file", "pairs").count().where(F.col("count") == k).drop("count")


def _included(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates that hold, all found in one pass over the rows.

    A row makes one entry for each candidate of its file, on either side: the digest
    of its texts in the candidate's columns. Entries combine before they move. A
    candidate fails when a digest of the dependent file has no match.
    """
    numbered = stored(candidates.withColumn("candidate", F.monotonically_increasing_id()), "composite-candidates")
    sides = [numbered.select(F.col(f"{side}_file").alias("file_id"), "candidate", F.lit(side == "ref").alias("held"), F.col(f"pairs.{at}").alias("columns"))
             for side, at in (("dep", "a"), ("ref", "b"))]
    entries = rows.join(broadcast_if_small(sides[0].union(sides[1])), "file_id").select(
        "candidate", "held", F.sha2(F.to_json(F.transform("columns", lambda i: F.get(F.col("texts"), i - 1))), 256).alias("texts"))
    matched = entries.groupBy("candidate", "texts").agg(F.bool_or("held").alias("held"))
    failed = matched.where("NOT held").select("candidate").distinct()
    return numbered.join(failed, "candidate", "left_anti").drop("candidate")


def composite_inclusions(cells: DataFrame) -> DataFrame:
    """The largest multi-column inclusions between every two files of a folder.

    ``cells`` has ``folder, file_id, row_no, column_idx, column_name, value``; NULL
    counts as the text ``'null'``. Columns ``A1..Ak`` of one file are included in
    ``B1..Bk`` of another when every row's texts in the first occur together in one
    row of the second. The search goes by size: sets of ``k`` column pairs are only
    tried when all their smaller sets hold, and all of them in one pass.
    """
    cells = cells.withColumn("value", F.coalesce("value", F.lit(NULL_TEXT)))
    by_place = lambda name: F.transform(F.array_sort(F.collect_list(F.struct("column_idx", name))), lambda c: c[name])  # one row's columns
    rows = stored(cells.groupBy("file_id", "row_no").agg(by_place("value").alias("texts")).select("file_id", "texts").distinct(), "file-rows")
    headers = cells.where("row_no = 1").groupBy("folder", "file_id").agg(by_place("column_name").alias("names"))
    single = FileColumns(cells).inclusions().select("dep_file", "ref_file", F.array(F.struct(F.col("dep_idx").alias("a"), F.col("ref_idx").alias("b"))).alias("pairs"))

    valid, k, largest = stored(single, "inclusions"), 1, []
    while not valid.isEmpty():
        k += 1
        wider = stored(_included(rows, _candidates(valid, k)), "composite-inclusions")
        if k > 2:
            part_of_wider = wider.select("dep_file", "ref_file", F.explode(_without(F.col("pairs"), k)).alias("pairs"))
            largest.append(valid.join(part_of_wider, ["dep_file", "ref_file", "pairs"], "left_anti"))
        valid = wider
    found = reduce(DataFrame.union, largest, valid)

    columns = found.select("dep_file", "ref_file", F.col("pairs.a").alias("dependent"), F.col("pairs.b").alias("referenced"))
    names = lambda side: headers.select(F.col("file_id").alias(side), F.col("names").alias(f"{side}_names"), *(["folder"] if side == "dep_file" else []))
    named = columns.join(names("dep_file"), "dep_file").join(names("ref_file"), "ref_file")
    pick = lambda of, idx: F.transform(idx, lambda i: F.get(F.col(of), i - 1))
    return named.select("folder", F.col("dep_file").alias("dependent_file"), F.col("ref_file").alias("referenced_file"), "dependent", "referenced",
                        pick("dep_file_names", "dependent").alias("dependent_names"), pick("ref_file_names", "referenced").alias("referenced_names"))


def composite_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the composite inclusions of all folders and return them as written."""
    cells = stored(delimited.cells(read_sources(spark, data_dir)), "csv-cells")
    return stored(composite_inclusions(cells), "composite-foreign-keys")
