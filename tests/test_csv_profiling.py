"""Delimited-file parsing and per-folder inclusion discovery against plain Python."""

from __future__ import annotations


import csv_reference as ref
import pytest
from conftest import rows, scale_path
from pyspark.sql import functions as F

from tabsift.plans import csv_profiling as C
from tabsift.sources import delimited

SCHEMA = "file_id long, folder string, file_name string, content string"

# Made-up files for the test: quoting, escapes, CRLF, blank lines, an
# unclosed quote, a ragged row, a repeated column name and non-table files.
HANDMADE = [
    (1, "f1", "stops.csv", 'town;wharf;owner\nHarbour;7;"Lee\nHarbour;8;Ono\n'),
    (2, "f1", "lines.csv", "city;dock;title\r\nHarbour;7;Harbour\r\n\r\nHarbour;8;Night bus\r\n"),
    (3, "f1", "README.txt", "not a table; really\n"),
    (4, "f1", "LEGACY.CSV", "a;b\n1;2\n"),
    (5, "f1", "empty.csv", ""),
    (6, "f1", "null.csv", None),
    (7, "f2", "x y.v2.csv", 'id;name;note\n1;"a; b";"say \\"hi\\""\n2;;null\n3;c\n4;d;e;extra\n'),
    (8, "f2", "dup.csv", "id;id;k\n1;9;4\n2;8;4.0\n"),
    (9, "f2", "header_only.csv", "q;r\n"),
    (10, "f3", "num.csv", "k;v\n4;04\n 4;4\n"),
]


def handmade(spark):
    return spark.createDataFrame(HANDMADE, SCHEMA)


def test_tokenizer_matches_character_loop(spark):
    lines = ['a;;b', 'a;', ';"x;y";z', '1;"unclosed; more', '"said \\"ok\\" twice";q', ' ;  b', '""', 'x']
    df = spark.createDataFrame([(l,) for l in lines], "l string")
    for pattern, trim in ((delimited.FIELD_PATTERN, False), (delimited.FIELD_PATTERN_TRIM_LEADING, True)):
        texts = df.select(F.transform(delimited.tokens(df.l, pattern), delimited.unquote).alias("t")).collect()
        got = [list(r.t) for r in texts]
        assert got == [[t for t, _ in ref.parse_line(l, trim)] for l in lines]


def test_handmade_inventory_cells_ragged(spark):
    src = handmade(spark)
    assert rows(delimited.inventory(src)) == sorted(ref.inventory(HANDMADE), key=repr)
    got_cells = rows(delimited.cells(src).select("file_id", "row_no", "column_idx", "column_name", "value"))
    assert got_cells == sorted(ref.cells(HANDMADE), key=repr)
    assert rows(delimited.ragged_lines(src)) == sorted(ref.ragged(HANDMADE), key=repr)


def test_handmade_inds(spark):
    src = handmade(spark)
    for nulls in ("literal", "ignore"):
        for qualify in (False, True):
            got = rows(C.folder_inds(src, nulls, qualify))
            assert got == sorted(set(ref.inds(HANDMADE, nulls, qualify)), key=repr), (nulls, qualify)
    expected_f1 = {("f1", "city", "title"), ("f1", "city", "town"), ("f1", "dock", "wharf"), ("f1", "town", "city"),
                   ("f1", "town", "title"), ("f1", "wharf", "dock")}
    assert {r for r in rows(C.folder_inds(src)) if r[0] == "f1"} == expected_f1


def test_handmade_sets_and_fk(spark):
    src = handmade(spark)
    got = sorted(((f, list(a), n) for f, a, n in rows(C.folder_value_sets(src))), key=repr)
    assert got == sorted(ref.value_sets(HANDMADE), key=repr)
    assert rows(C.folder_fk_candidates(src)) == sorted(ref.fk_candidates(HANDMADE), key=repr)


def test_folder_without_tables_is_rejected(spark):
    with pytest.raises(ValueError, match="no \\*.csv table"):
        C.single_folder_inds(handmade(spark), "nowhere")
    # '4', ' 4' and '04' are different texts, so neither column includes the other.
    assert C.single_folder_inds(handmade(spark), "f3").count() == 0


def test_many_columns_in_one_folder(spark):
    header = ";".join(f"c{i:02d}" for i in range(70))
    body = "\n".join(";".join(str((r * (i % 5)) % 3) for i in range(70)) for r in range(4))
    # A wide folder (two mask words) next to a narrow one (one word).
    data = [(1, "w", "wide.csv", header + "\n" + body + "\n"), (2, "w", "k.csv", "c00;z\n0;1\n"),
            (3, "n", "a.csv", "x;y\n1;1\n2;1\n"), (4, "n", "b.csv", "y;z\n1;2\n")]
    src = spark.createDataFrame(data, SCHEMA)
    assert rows(C.folder_inds(src)) == sorted(set(ref.inds(data)), key=repr)
    assert rows(C.folder_fk_candidates(src)) == sorted(ref.fk_candidates(data), key=repr)
    got_sets = sorted(((f, list(a), n) for f, a, n in rows(C.folder_value_sets(src))), key=repr)
    assert got_sets == sorted(ref.value_sets(data), key=repr)
    assert rows(C.folder_column_profile(src)) == sorted(ref.column_profile(data), key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sources_tables_match_python(spark, data_root, scale):
    d = scale_path(data_root, scale)
    src = C.read_sources(spark, d)
    local = [tuple(r) for r in src.select("file_id", "folder", "file_name", "content").collect()]
    assert rows(C.csv_table_inventory(spark, d)) == sorted(ref.inventory(local), key=repr)
    assert rows(C.csv_cells(spark, d)) == sorted(ref.cells(local), key=repr)
    assert rows(C.csv_ragged_rows(spark, d)) == sorted(ref.ragged(local), key=repr)
    assert rows(C.csv_folder_inds(spark, d)) == sorted(set(ref.inds(local)), key=repr)
    assert rows(C.csv_folder_inds_ignore_nulls(spark, d)) == sorted(set(ref.inds(local, "ignore")), key=repr)
    assert rows(C.csv_folder_inds_qualified(spark, d)) == sorted(set(ref.inds(local, qualify=True)), key=repr)
    assert rows(C.csv_fk_candidates(spark, d)) == sorted(ref.fk_candidates(local), key=repr)
    got_sets = sorted(((f, list(a), n) for f, a, n in rows(C.csv_value_sets(spark, d))), key=repr)
    assert got_sets == sorted(ref.value_sets(local), key=repr)


def test_folder_reports_written(spark, tmp_path):
    out = str(tmp_path / "reports")
    C.write_folder_reports(C.folder_inds(handmade(spark)), out)
    back = spark.read.text(out).where("folder = 'f1'").collect()
    assert sorted(r.value for r in back) == ["city < title, town", "dock < wharf", "town < city, title", "wharf < dock"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_column_profile_matches_python(spark, data_root, scale):
    d = scale_path(data_root, scale)
    local = [tuple(r) for r in C.read_sources(spark, d).select("file_id", "folder", "file_name", "content").collect()]
    assert rows(C.csv_column_profile(spark, d)) == sorted(ref.column_profile(local), key=repr)
    assert rows(C.folder_column_profile(handmade(spark))) == sorted(ref.column_profile(HANDMADE), key=repr)


def test_long_quoted_fields_and_unclosed_quotes(spark):
    # made-up lines: a very long quoted field, many escaped quotes, and a quote that is never closed
    long, escaped = "x;" * 150_000, '\\"' * 3_000
    lines = [f'1;"{long}";2', f'"{escaped}";z', '1;"abc;']
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    for pattern in (delimited.FIELD_PATTERN, delimited.FIELD_PATTERN_TRIM_LEADING):
        got = [r.t for r in df.select(F.transform(delimited.tokens(df.l, pattern), delimited.unquote).alias("t")).collect()]
        assert got == [["1", long, "2"], ['"' * 3_000, "z"], ["1", "abc;"]]


def test_dots_in_file_and_column_names_keep_columns_apart(spark):
    files = [(1, "f", "a.b.csv", "c\n1\n2\n"), (2, "f", "a.csv", "b.c\n1\n2\n3\n")]
    pairs = C.folder_fk_candidates(spark.createDataFrame(files, SCHEMA))
    assert rows(pairs) == [("f", "a.b.c", "a.b.c", 2)]
