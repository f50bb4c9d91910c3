"""Credential dump files, one row per physical line.

Each dump starts with a header ``ID;Name;PasswordChars;PasswordLength;
Password;Hint1;...;HintK``. Data lines carry a record id, a name, the
alphabet the password was drawn from, the password length, the hex SHA-256 of
the password and K hint digests. The dialect is that of
``tabsift.sources.delimited`` with white space leading a field dropped; an
unquoted empty field is NULL while a quoted empty field is the empty string.

A line whose field count differs from its dump's header is *ragged*; a line
whose id is not an integer has a *bad id*. Both are quarantined rather than
guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.operators.joins import broadcast_if_small
from tabsift.sources.delimited import FIELD_PATTERN_TRIM_LEADING, is_quoted, tokens, unquote

RECORD_COLS = ["dump", "line_no", "id", "name", "alphabet", "length", "digest", "hints"]


def _field(fields: Column, i: int) -> Column:
    """Text of field ``i``; NULL for a missing or unquoted empty field."""
    tok = F.get(fields, i)
    return F.when(tok.isNotNull() & (is_quoted(tok) | (tok != "")), unquote(tok))


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their tokens and their dump's header width.

    Drops each dump's header (line 1) and blank lines. Columns: the input
    columns plus ``fields array<string>``, ``n_fields``, ``n_header``.
    """
    header = lines.where(F.col("line_no") == 1).select(
        "dump", F.size(tokens(F.col("line"), FIELD_PATTERN_TRIM_LEADING)).alias("n_header"))
    data = lines.where((F.col("line_no") != 1) & ~F.col("line").rlike(r"^\s*$"))
    data = data.withColumn("fields", tokens(F.col("line"), FIELD_PATTERN_TRIM_LEADING))
    # One header row per dump: broadcast when that count is small, so that a
    # dump holding a large share of all lines is never shuffled to one task.
    return data.join(broadcast_if_small(header), "dump").withColumn("n_fields", F.size("fields"))


def typed(split: DataFrame) -> DataFrame:
    """Typed fields of split lines (any field count)."""
    hint_tokens = F.slice(F.col("fields"), 6, F.greatest(F.col("n_fields") - 5, F.lit(0)))
    hints = F.filter(F.transform(hint_tokens, unquote), lambda h: h != "")
    return split.select(
        "*",
        _field(F.col("fields"), 0).try_cast("int").alias("id"),
        _field(F.col("fields"), 1).alias("name"),
        _field(F.col("fields"), 2).alias("alphabet"),
        _field(F.col("fields"), 3).try_cast("int").alias("length"),
        _field(F.col("fields"), 4).alias("digest"),
        hints.alias("hints"),
    )


def parse_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per non-ragged data line, repeated lines included.

    ``keep`` names further input columns to carry along (``line_id``, say).
    """
    t = typed(split_lines(lines))
    return t.where(F.col("n_fields") == F.col("n_header")).select(*RECORD_COLS, *(keep or []))


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that cannot become records: ``dump, line_no, reason, line``."""
    t = typed(split_lines(lines))
    reason = F.when(F.col("n_fields") != F.col("n_header"), F.lit("ragged")).when(F.col("id").isNull(), F.lit("bad_id"))
    return t.select("dump", "line_no", reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def distinct_letters(alphabet: Column) -> Column:
    """The alphabet's distinct letters in first-seen order, as a string."""
    return F.array_join(F.array_distinct(F.split(alphabet, "")), "")
