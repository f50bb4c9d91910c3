"""Delimited text: ``;``-separated files with a header line.

Two inputs carry this dialect. A *file table* holds one row per file with its
whole text in a ``content`` column (``file_id, folder, file_name, content``);
real folders of files on a file system are read with Spark's CSV reader.

Dialect: fields split on ``;`` outside double quotes; a quoted field may hold
``;`` and backslash-escaped quotes, and loses its quotes; an unclosed quote
keeps the rest of the line without it. Lines end in LF or CRLF and blank lines
are skipped; the first non-blank line is the header. Missing trailing fields
are empty and extra ones are dropped, but field counts are kept so that ragged
lines can be quarantined.

Parsing stays in the JVM: lines come from ``split``, fields from one
``regexp_extract_all`` whose pattern matches one field after each separator.
A file is parsed inside the task that reads its row, so nothing is shuffled
until a job aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One field after each separator: a quoted field (escapes allowed, closing
#: quote optional) or a run of non-separator characters. All repetitions are
#: possessive: the regex engine neither recurses nor backtracks, so fields may
#: be of any length.
FIELD_PATTERN = r';("[^"\\]*+(?:\\.[^"\\]*+)*+"?[^;]*+|[^;]*+)'

#: The same, dropping white space that leads a field.
FIELD_PATTERN_TRIM_LEADING = r';[ \t]*+("[^"\\]*+(?:\\.[^"\\]*+)*+"?[^;]*+|[^;]*+)'

_QUOTED_BODY = r'^"([^"\\]*+(?:\\.[^"\\]*+)*+)'


def tokens(line: Column, pattern: str = FIELD_PATTERN) -> Column:
    """Raw field tokens of a line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(pattern), 1)


def is_quoted(token: Column) -> Column:
    return token.startswith('"')


def unquote(token: Column) -> Column:
    """Field text: quotes removed and ``\\"`` turned into ``"`` for quoted fields."""
    body = F.replace(F.regexp_extract(token, _QUOTED_BODY, 1), F.lit('\\"'), F.lit('"'))
    return F.when(is_quoted(token), body).otherwise(token)


def is_table_file(file_name: Column, content: Column) -> Column:
    """Files read as tables: named ``*.csv`` (case-sensitive) with non-empty text."""
    return file_name.endswith(".csv") & content.isNotNull() & (content != "")


def _numbered_lines(content: Column) -> Column:
    """Array of ``struct(line_no, text)`` for the non-blank lines, CR stripped."""
    entries = F.transform(F.split(content, "\n"),
                          lambda text, i: F.struct((i + 1).cast("long").alias("line_no"),
                                                   F.regexp_replace(text, "\r$", "").alias("text")))
    return F.filter(entries, lambda e: e["text"] != "")


def file_tables(sources: DataFrame, pattern: str = FIELD_PATTERN) -> DataFrame:
    """The table files with their parsed header and their non-blank data lines.

    Columns: ``file_id, folder, file_name, header array<string>, n_header int,
    data array<struct<line_no, text>>``.
    """
    lines = _numbered_lines(F.col("content"))
    parsed = (sources.where(is_table_file(F.col("file_name"), F.col("content")))
              .select("file_id", "folder", "file_name", lines.alias("lines")))
    header = F.transform(tokens(F.col("lines")[0]["text"], pattern), unquote)
    n_lines = F.size("lines")
    return parsed.select(
        "file_id", "folder", "file_name",
        F.when(n_lines > 0, header).otherwise(F.array().cast("array<string>")).alias("header"),
        F.slice("lines", 2, F.greatest(n_lines - 1, F.lit(0))).alias("data"),
    ).withColumn("n_header", F.size("header"))


def data_lines(sources: DataFrame, pattern: str = FIELD_PATTERN) -> DataFrame:
    """One row per non-blank data line of every table file.

    ``row_no`` counts data lines from 1, ``line_no`` is the physical line
    (header = 1 unless blank lines lead), ``fields`` the raw tokens.
    """
    files = file_tables(sources, pattern)
    exploded = files.select("file_id", "folder", "file_name", "header", "n_header",
                            F.posexplode("data").alias("pos", "line"))
    return exploded.select(
        "file_id", "folder", "file_name", "header", "n_header",
        (F.col("pos") + 1).cast("long").alias("row_no"),
        F.col("line")["line_no"].alias("line_no"),
        tokens(F.col("line")["text"], pattern).alias("fields"),
    )


def inventory(sources: DataFrame) -> DataFrame:
    """One row per file: whether it is a table, with header width and data-row count."""
    lines = _numbered_lines(F.col("content"))
    table = is_table_file(F.col("file_name"), F.col("content"))
    n_lines = F.size(lines)
    header_width = F.size(tokens(lines[0]["text"]))
    return sources.select(
        "file_id", "folder", "file_name", table.alias("is_table"),
        F.when(table, F.when(n_lines > 0, header_width).otherwise(F.lit(0))).cast("int").alias("n_columns"),
        F.when(table, F.greatest(n_lines - 1, F.lit(0))).cast("long").alias("n_rows"),
    )


def cells(sources: DataFrame) -> DataFrame:
    """Unpivot every table to one row per data line and header column.

    ``value`` is the field text, NULL for an empty or missing field; fields
    beyond the header are dropped. Header-only files give no rows.
    """
    lines = data_lines(sources)
    padded = F.transform(F.sequence(F.lit(0), F.greatest(F.col("n_header") - 1, F.lit(0))),
                         lambda i: F.struct((i + 1).cast("int").alias("column_idx"),
                                            F.get(F.col("header"), i).alias("column_name"),
                                            F.get(F.col("fields"), i).alias("token")))
    exploded = lines.where(F.col("n_header") > 0).select(
        "file_id", "folder", "file_name", "row_no", F.inline(padded))
    text = unquote(F.col("token"))
    return exploded.select("file_id", "folder", "file_name", "row_no", "column_idx", "column_name",
                           F.when(text != "", text).alias("value"))


def ragged_lines(sources: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header's."""
    lines = data_lines(sources)
    return lines.select("file_id", "line_no", F.size("fields").cast("int").alias("n_fields"),
                        F.col("n_header").cast("int").alias("n_header")).where(
        F.col("n_fields") != F.col("n_header"))


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the regular ``*.csv`` files directly in ``folder`` (case-sensitive).

    Listing goes through Spark's file index (only paths are read), so it works
    on any file system Spark can reach. Spark skips empty files and names that
    start with ``_`` or ``.``.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .option("recursiveFileLookup", "false").load(folder).select("path"))
    return sorted(r.path for r in listing.collect())


def read_delimited(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
                   encoding: str = "UTF-8", quote: str = '"', escape: str = "\\",
                   ignore_leading_white_space: bool = True, drop_ragged: bool = False,
                   **options: str) -> DataFrame:
    """Read a delimited file with a configurable dialect, every field as a string.

    An unquoted empty field is NULL and a quoted empty field (``""``) is the
    empty string: the reader's NULL text is set to a NUL character, which no
    field holds, so only truly empty fields become NULL. ``drop_ragged`` skips
    rows whose field count differs from the header's (the result is cached,
    because the CSV reader decides what is malformed only for the columns a
    query reads).
    """
    reader = (spark.read.option("sep", sep).option("header", str(header).lower())
              .option("encoding", encoding).option("quote", quote).option("escape", escape)
              .option("ignoreLeadingWhiteSpace", str(ignore_leading_white_space).lower())
              .option("multiLine", "false").option("inferSchema", "false")
              .option("nullValue", "\u0000"))
    if drop_ragged:
        reader = reader.option("mode", "DROPMALFORMED")
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return df.cache() if drop_ragged else df


def read_csv_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Each ``*.csv`` file of a folder as its own table: ``;``, header, all strings.

    Raises ``ValueError`` when the folder holds no such file.
    """
    paths = list_csv_files(spark, folder)
    if not paths:
        raise ValueError(f"no *.csv tables in {folder!r}")
    tables = {}
    for path in paths:
        name = path.rstrip("/").rsplit("/", 1)[-1][: -len(".csv")]
        tables[name] = read_delimited(spark, path, ignore_leading_white_space=False)
    return tables
