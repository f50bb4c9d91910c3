"""Reading delimited files from a file system."""

from __future__ import annotations

import pytest
from conftest import rows

from tabsift.operators.inclusion import discover_inds, report_lines
from tabsift.sources import delimited


def write(path, text):
    path.write_text(text, encoding="utf-8")


def test_folder_of_csv_files(spark, tmp_path):
    write(tmp_path / "city_stops.csv", 'town;wharf;owner\nHarbour;7;"Lee\nHarbour;8;Ono\n')
    write(tmp_path / "city_lines.csv", "city;dock;title\nHarbour;7;Harbour\nHarbour;8;Night bus\n")
    write(tmp_path / "notes.txt", "a;b\n1;2\n")
    write(tmp_path / "UPPER.CSV", "a;b\n1;2\n")
    (tmp_path / "sub").mkdir()
    write(tmp_path / "sub" / "inner.csv", "z\n1\n")
    tables = delimited.read_csv_tables(spark, str(tmp_path))
    assert sorted(tables) == ["city_lines", "city_stops"]
    lines = sorted(r.line for r in report_lines(discover_inds(tables)).collect())
    assert lines == ["city < title, town", "dock < wharf", "town < city, title", "wharf < dock"]


def test_empty_folder_is_rejected(spark, tmp_path):
    write(tmp_path / "readme.txt", "nothing here\n")
    with pytest.raises(ValueError, match="no \\*.csv tables"):
        delimited.read_csv_tables(spark, str(tmp_path))


def test_dialect_nulls_and_ragged_rows(spark, tmp_path):
    path = tmp_path / "records.csv"
    write(path, 'ID;Name;Code\n1;;x\n2;"";y\n3;  lead;z\n4;short\n5;a;b;c\n')
    df = delimited.read_delimited(spark, str(path))
    got = {r.ID: (r.Name, r.Code) for r in df.collect()}
    assert got["1"] == (None, "x") and got["2"] == ("", "y") and got["3"] == ("lead", "z")
    kept = delimited.read_delimited(spark, str(path), drop_ragged=True)
    assert sorted(r.ID for r in kept.collect()) == ["1", "2", "3"]
    assert kept.count() == 3
    assert rows(kept.select("ID")) == [("1",), ("2",), ("3",)]
