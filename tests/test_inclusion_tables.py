"""Inclusion dependencies over in-memory tables and the order-processing tables."""

from __future__ import annotations

import itertools

from conftest import duck_views, rows

from tabsift.operators.inclusion import discover_inds, report_lines
from tabsift.plans import profiling
from tabsift.sources.tables import ORDER_TABLES


def brute_force(tables: dict[str, list[dict]], nulls="literal", qualify=False):
    values: dict[str, set] = {}
    for t, recs in tables.items():
        for rec in recs:
            for c, v in rec.items():
                name = f"{t}.{c}" if qualify else c
                values.setdefault(name, set())
                if v is None:
                    if nulls == "ignore":
                        continue
                    v = "null"
                values[name].add(str(v))
    values = {k: v for k, v in values.items() if v}
    return sorted((a, b) for a, b in itertools.permutations(values, 2) if values[a] <= values[b])


def test_tiny_tables_and_report(spark):
    stops = [{"town": "Harbour", "wharf": "7", "owner": "Lee"}, {"town": "Harbour", "wharf": "8", "owner": "Ono"}]
    lines = [{"city": "Harbour", "dock": "7", "title": "Harbour"}, {"city": "Harbour", "dock": "8", "title": "Night bus"}]
    tables = {"stops": spark.createDataFrame(stops), "lines": spark.createDataFrame(lines)}
    got = rows(discover_inds(tables))
    assert got == brute_force({"stops": stops, "lines": lines})
    lines = sorted(r.line for r in report_lines(discover_inds(tables)).collect())
    assert lines == ["city < title, town", "dock < wharf", "town < city, title", "wharf < dock"]


def test_nulls_text_forms_and_qualify(spark):
    a = [{"x": None, "y": "null", "z": "4"}, {"x": "4", "y": "4.0", "z": "04"}]
    b = [{"x": "null", "w": None}, {"x": "4", "w": None}]
    sa = spark.createDataFrame(a, "x string, y string, z string")
    sb = spark.createDataFrame(b, "x string, w string")
    empty = spark.createDataFrame([], "q string")
    tables = {"a": sa, "b": sb, "e": empty}
    for nulls in ("literal", "ignore"):
        for qualify in (False, True):
            got = rows(discover_inds(tables, nulls=nulls, qualify=qualify))
            assert got == brute_force({"a": a, "b": b}, nulls, qualify), (nulls, qualify)


def test_more_than_64_columns(spark):
    width = 70
    recs = [{f"c{i:03d}": str((r * (i % 7)) % 5) for i in range(width)} for r in range(6)]
    df = spark.createDataFrame(recs)
    assert rows(discover_inds({"wide": df})) == brute_force({"wide": recs})


def test_order_tables_match_duckdb(spark, small_dir):
    con = duck_views(small_dir, ORDER_TABLES)
    expected = sorted(con.execute(profiling.ORDER_TABLE_INDS_SQL).fetchall(), key=repr)
    got = rows(profiling.order_table_inds(spark, small_dir))
    assert got == expected and len(got) == 95
    lines = rows(profiling.order_table_ind_lines(spark, small_dir))
    assert lines == sorted(con.execute(profiling.ORDER_TABLE_IND_LINES_SQL).fetchall(), key=repr)


def test_report_written_sorted(spark, small_dir, tmp_path):
    out = str(tmp_path / "report")
    profiling.write_report(profiling.order_table_ind_lines(spark, small_dir), out)
    text = [r.value for r in spark.read.text(out).collect()]
    deps = [line.split(" < ")[0] for line in text]
    assert deps == sorted(deps) and len(deps) == 16
