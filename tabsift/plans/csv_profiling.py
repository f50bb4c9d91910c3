"""Profiling of folders of delimited files held in a file table.

Each folder is an independent collection of tables (an export of one team,
say); its ``*.csv`` files are the tables and their header names the columns.
The jobs here list and parse the files, unpivot them to cells, and find the
inclusion dependencies of every folder at once, with the folder as the scope
of every aggregation.

Column numbers are assigned per folder from the headers alone (a catalogue as
small as the schemas). They are attached to each file row before its lines
are exploded, so no join ever touches cell-sized data; the only cell-sized
shuffle is the ``bit_or`` aggregation by ``(folder, value)``, combined map-side.
Masks are as wide as each folder needs (see ``FolderColumns``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.functions.bits import WORD_BITS
from tabsift.operators.inclusion import attribute_sets, inclusion_pairs, mask_names, members, one_hot, value_masks
from tabsift.functions.text import NULL_TEXT
from tabsift.session import stored
from tabsift.sources import delimited
from tabsift.sources.files import csv_files
from tabsift.sources.tables import read_table


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_sources")


def _table_name(file_name):
    return F.regexp_replace(file_name, r"\.csv$", "")


def _column_name(file_name, header_name, qualify: bool):
    return F.concat(_table_name(file_name), F.lit("."), header_name) if qualify else header_name


class FolderColumns:
    """Per-folder column catalogue and the cells of every folder, numbered by it.

    ``catalogue``: ``folder, idx, name, table, k`` with ``idx`` following the
    code-point order of the names inside the folder and ``k`` the folder's
    mask width in 64-bit words. ``cells``: ``folder, k, idx, value``.

    Masks are as wide as their own folder needs: folders are grouped by
    width, and every job runs once per width class (a handful of classes),
    so one folder with thousands of columns does not widen the cells of all
    the others.
    """

    def __init__(self, sources: DataFrame, nulls: str = "literal", qualify: bool = False):
        files = delimited.file_tables(sources)
        fields = files.select("file_id", "folder", "file_name", F.posexplode("header").alias("pos", "header_name"))
        fields = fields.withColumn("name", _column_name(F.col("file_name"), F.col("header_name"), qualify))
        # A file name and a header may both hold dots: the joined name alone could mean two columns.
        fields = fields.withColumn("key", F.concat_ws("\0", "file_name", "header_name") if qualify else F.col("name"))
        names = fields.groupBy("folder", "name", "key").agg(F.min(_table_name(F.col("file_name"))).alias("table"))
        self.catalogue = numbered_catalogue(names)
        self.classes = width_classes(self.catalogue)

        numbered = fields.join(self.catalogue.select("folder", "key", "idx", "k"), ["folder", "key"])
        col_map = numbered.groupBy("file_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "idx"))), lambda s: s["idx"]).alias("col_map"),
            F.max("k").alias("k"))
        lines = files.join(col_map, "file_id").select(
            "folder", "k", "n_header", "col_map", F.explode("data").alias("line")).select(
            "folder", "k", "n_header", "col_map", delimited.tokens(F.col("line")["text"]).alias("fields"))
        per_field = F.transform(F.sequence(F.lit(0), F.greatest(F.col("n_header") - 1, F.lit(0))),
                                lambda i: F.struct(F.get(F.col("col_map"), i).alias("idx"),
                                                   F.get(F.col("fields"), i).alias("token")))
        raw = lines.where(F.col("n_header") > 0).select("folder", "k", F.inline(per_field))
        text = delimited.unquote(F.col("token"))
        value = F.when(text != "", text)
        if nulls == "literal":
            value = F.coalesce(value, F.lit(NULL_TEXT))
        elif nulls != "ignore":
            raise ValueError(f"nulls must be 'literal' or 'ignore', not {nulls!r}")
        cells = raw.select("folder", "k", "idx", value.alias("value"))
        if nulls == "ignore":
            cells = cells.where(F.col("value").isNotNull())
        self.cells = cells

    def masked(self, k: int) -> DataFrame:
        """Cells of the folders of width class ``k``, with their one-hot masks."""
        return masked_cells(self.cells, k)

    def value_masks(self, k: int) -> DataFrame:
        return value_masks(self.masked(k), ["folder"], k)

    def sets(self, k: int, counts: bool = False) -> DataFrame:
        return attribute_sets(self.value_masks(k), ["folder"], k, counts)

    def per_class(self, build) -> DataFrame:
        """Union of ``build(k)`` over the width classes."""
        return reduce(DataFrame.unionByName, [build(k) for k in self.classes])

    def named(self, pairs: DataFrame) -> DataFrame:
        """Replace column numbers ``dep``/``ref`` by names."""
        return name_pairs(pairs, self.catalogue)

    def pairs(self) -> DataFrame:
        return self.per_class(lambda k: self.named(inclusion_pairs(self.sets(k), ["folder"], k))
                              .select("folder", "dependent", "referenced"))

    def folder_names(self) -> DataFrame:
        """One row per folder: its column names ordered by column number."""
        return self.catalogue.groupBy("folder").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("idx", "name"))), lambda s: s["name"]).alias("names"))


def numbered_catalogue(names: DataFrame) -> DataFrame:
    """Number the distinct ``folder, name, key`` rows per folder and add the folder's width class.

    Both windows run over one folder's column names, a set as small as its
    schemas.
    """
    numbered = names.withColumn("idx", (F.dense_rank().over(Window.partitionBy("folder").orderBy("name", "key")) - 1)
                                .cast("int"))
    width = F.max("idx").over(Window.partitionBy("folder")) + 1
    return numbered.withColumn("k", F.ceil(width / WORD_BITS).cast("int"))


def width_classes(catalogue: DataFrame) -> list[int]:
    """The distinct mask widths (one small value per class, never per folder)."""
    return sorted(r[0] for r in catalogue.select("k").distinct().collect()) or [1]


def masked_cells(cells: DataFrame, k: int) -> DataFrame:
    return cells.where(F.col("k") == k).select("folder", "idx", "value", *one_hot(F.col("idx"), k))


def name_pairs(pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
    cat = catalogue.select("folder", "idx", "name")
    dep = cat.withColumnRenamed("idx", "dep").withColumnRenamed("name", "dependent")
    ref = cat.withColumnRenamed("idx", "ref").withColumnRenamed("name", "referenced")
    return pairs.join(dep, ["folder", "dep"]).join(ref, ["folder", "ref"])


def folder_inds(sources: DataFrame, nulls: str = "literal", qualify: bool = False) -> DataFrame:
    """Inclusion dependencies of every folder: ``folder, dependent, referenced``."""
    return FolderColumns(sources, nulls, qualify).pairs()


def single_folder_inds(sources: DataFrame, folder: str, nulls: str = "literal",
                       qualify: bool = False) -> DataFrame:
    """Inclusion dependencies of one folder; ``ValueError`` if it has no tables."""
    chosen = sources.where(F.col("folder") == folder)
    has_table = chosen.where(delimited.is_table_file(F.col("file_name"), F.col("content"))).limit(1).count()
    if not has_table:
        raise ValueError(f"folder {folder!r} holds no *.csv table")
    return folder_inds(chosen, nulls, qualify)


def folder_value_sets(sources: DataFrame) -> DataFrame:
    """Distinct attribute sets per folder: ``folder, attrs, n_values``."""
    fc = FolderColumns(sources)
    names = fc.folder_names()

    def build(k):
        named = fc.sets(k, counts=True).join(names, "folder")
        return named.select("folder", F.transform(members(k), lambda i: F.get(F.col("names"), i)).alias("attrs"),
                            "n_values")
    return fc.per_class(build)


def _distinct_and_pairs(fc: FolderColumns) -> tuple[DataFrame, DataFrame]:
    """Per column its distinct count, and the inclusion pairs, over all width classes."""
    counted = {k: fc.sets(k, counts=True) for k in fc.classes}

    def distinct(k):
        return (counted[k].select("folder", F.explode(members(k)).alias("idx"), "n_values")
                .groupBy("folder", "idx").agg(F.sum("n_values").alias("n_distinct")))

    def pairs(k):
        # The same counted sets, so the cells are aggregated once for both.
        return inclusion_pairs(counted[k].drop("n_values"), ["folder"], k)
    return fc.per_class(distinct), fc.per_class(pairs)


def folder_fk_candidates(sources: DataFrame) -> DataFrame:
    """Cross-file pairs A < B where B's non-empty values never repeat.

    Columns are named ``table.column`` and empty fields are skipped. Distinct
    counts come from the attribute sets (a column's distinct values are the
    values of the sets holding it), and field counts from a map-side combined
    count of cells, so no per-column distinct aggregation is needed.
    """
    fc = FolderColumns(sources, nulls="ignore", qualify=True)
    distinct, pairs = _distinct_and_pairs(fc)
    filled = fc.cells.groupBy("folder", "idx").agg(F.count(F.lit(1)).alias("n_filled"))
    stats = distinct.join(filled, ["folder", "idx"]).join(fc.catalogue, ["folder", "idx"])
    dep = stats.select("folder", F.col("idx").alias("dep"), F.col("table").alias("dep_table"),
                       F.col("n_distinct").alias("n_values"))
    ref = stats.where(F.col("n_filled") == F.col("n_distinct")).select(
        "folder", F.col("idx").alias("ref"), F.col("table").alias("ref_table"))
    joined = pairs.join(dep, ["folder", "dep"]).join(ref, ["folder", "ref"]).where(
        F.col("dep_table") != F.col("ref_table"))
    return fc.named(joined).select("folder", "dependent", "referenced", F.col("n_values").cast("long"))


def folder_report_lines(pairs: DataFrame) -> DataFrame:
    """One ``'dep < ref1, ref2'`` line per folder and dependent, names by code point."""
    grouped = pairs.groupBy("folder", "dependent").agg(F.array_sort(F.collect_set("referenced")).alias("refs"))
    return grouped.select("folder", "dependent",
                          F.concat(F.col("dependent"), F.lit(" < "), F.array_join("refs", ", ")).alias("line"))


def write_folder_reports(pairs: DataFrame, path: str) -> None:
    """Write one text report per folder (a ``folder=...`` sub-folder each), sorted by dependent."""
    lines = folder_report_lines(pairs)
    (lines.repartition("folder").sortWithinPartitions("folder", "dependent")
     .select("folder", "line").write.mode("errorifexists").partitionBy("folder").text(path))


def file_folder_inds(spark: SparkSession, root: str, report_path: str) -> DataFrame:
    """Inclusion dependencies of every folder of ``*.csv`` files below ``root``, with a text report per folder.

    All files are read in one scan. Raises ``ValueError`` when there is none.
    """
    sources = stored(csv_files(spark, root), "csv-files")
    if sources.isEmpty():
        raise ValueError(f"no *.csv tables below {root!r}")
    pairs = stored(folder_inds(sources), "folder-inds")
    write_folder_reports(pairs, report_path)
    return pairs


# Jobs over a data folder -------------------------------------------------

def csv_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of every folder, whether it is read as a table, and its size."""
    return delimited.inventory(read_sources(spark, data_dir))


def csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data cell of every table with its file, row and column."""
    return delimited.cells(read_sources(spark, data_dir)).select(
        "file_id", "row_no", "column_idx", "column_name", "value")


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count differs from the header's."""
    return delimited.ragged_lines(read_sources(spark, data_dir))


def write_ragged_rows(ragged: DataFrame, path: str) -> None:
    ragged.write.mode("errorifexists").parquet(path)


def csv_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_value_sets(read_sources(spark, data_dir))


def csv_folder_inds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_inds(read_sources(spark, data_dir))


def csv_folder_inds_ignore_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_inds(read_sources(spark, data_dir), nulls="ignore")


def csv_folder_inds_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_inds(read_sources(spark, data_dir), qualify=True)


def csv_fk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_fk_candidates(read_sources(spark, data_dir))


#: Bits of the per-column Bloom filters used by the approximate screen.
SCREEN_FILTER_BITS = 1 << 20


def folder_approximate_inds(sources: DataFrame, num_bits: int = SCREEN_FILTER_BITS) -> DataFrame:
    """Candidate inclusions from one Bloom filter per column: a superset of the exact pairs.

    Each column is summarized by the set of filter bits its values set
    (``pmod(xxhash64(value), num_bits)``); A is a candidate for B when every
    bit of A's filter is set in B's. As equal values set equal bits, every
    exact inclusion survives. The test runs as inclusion discovery over bit
    numbers instead of values: at most ``num_bits`` distinct keys per folder
    instead of all distinct values, and integer keys instead of strings.
    """
    fc = FolderColumns(sources)

    def build(k):
        bits = fc.masked(k).select("folder", F.pmod(F.xxhash64("value"), F.lit(num_bits).cast("long")).alias("value"),
                                   *mask_names(k))
        sets = attribute_sets(value_masks(bits, ["folder"], k), ["folder"], k)
        return fc.named(inclusion_pairs(sets, ["folder"], k)).select("folder", "dependent", "referenced")
    return fc.per_class(build)


def csv_approximate_inds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_approximate_inds(read_sources(spark, data_dir))


def named_cell_inds(cells: DataFrame) -> DataFrame:
    """Inclusion dependencies from ``folder, name, value`` cells (values already final text; cells may recur).

    The catalogue is stored, since it is used several times and each use would read all cells again.
    """
    catalogue = stored(numbered_catalogue(cells.select("folder", "name", F.col("name").alias("key")).distinct()), "folder-columns")
    numbered = cells.join(catalogue.select("folder", "name", "idx", "k"), ["folder", "name"]).select(
        "folder", "k", "idx", "value")

    def build(k):
        sets = attribute_sets(value_masks(masked_cells(numbered, k), ["folder"], k), ["folder"], k)
        return name_pairs(inclusion_pairs(sets, ["folder"], k), catalogue).select(
            "folder", "dependent", "referenced")
    return reduce(DataFrame.unionByName, [build(k) for k in width_classes(catalogue)])


def literal_cells(sources: DataFrame) -> DataFrame:
    """Distinct ``folder, name, value`` cells with empty fields as the text ``'null'``."""
    return delimited.cells(sources).select(
        "folder", F.col("column_name").alias("name"),
        F.coalesce(F.col("value"), F.lit(NULL_TEXT)).alias("value")).distinct()


def folder_column_profile(sources: DataFrame) -> DataFrame:
    """Per folder and ``table.column``: the statistics behind foreign-key ranking.

    ``n_filled`` non-empty fields, ``n_distinct`` distinct values,
    ``is_unique`` (filled, and no value repeats), ``n_included_in`` columns
    holding all its values and ``n_includes`` columns whose values it all
    holds. Empty fields are skipped. Distinct counts come from the attribute
    sets and inclusion counts from the pairs, so every figure is an
    aggregation of tables already built for inclusion discovery.
    """
    fc = FolderColumns(sources, nulls="ignore", qualify=True)
    distinct, pairs = _distinct_and_pairs(fc)
    filled = fc.cells.groupBy("folder", "idx").agg(F.count(F.lit(1)).alias("n_filled"))
    included_in = pairs.groupBy("folder", F.col("dep").alias("idx")).agg(F.count(F.lit(1)).alias("n_included_in"))
    includes = pairs.groupBy("folder", F.col("ref").alias("idx")).agg(F.count(F.lit(1)).alias("n_includes"))
    out = (fc.catalogue.join(filled, ["folder", "idx"], "left").join(distinct, ["folder", "idx"], "left")
           .join(included_in, ["folder", "idx"], "left").join(includes, ["folder", "idx"], "left"))
    zero = F.lit(0).cast("long")
    n_filled = F.coalesce("n_filled", zero)
    n_distinct = F.coalesce("n_distinct", zero)
    return out.select("folder", F.col("name").alias("column"), n_filled.cast("long").alias("n_filled"),
                      n_distinct.cast("long").alias("n_distinct"),
                      ((n_filled > 0) & (n_filled == n_distinct)).alias("is_unique"),
                      F.coalesce("n_included_in", zero).cast("long").alias("n_included_in"),
                      F.coalesce("n_includes", zero).cast("long").alias("n_includes"))


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder_column_profile(read_sources(spark, data_dir))
