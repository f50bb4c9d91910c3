"""Repair lists and composite foreign keys of folders of delimited files against plain Python."""

from __future__ import annotations

import itertools
from collections import defaultdict

import csv_reference as ref
import pytest
from conftest import rows, scale_path

from tabsift.plans import csv_references as R
from tabsift.plans.csv_profiling import read_sources
from tabsift.sources import delimited

SCHEMA = "file_id long, folder string, file_name string, content string"

# Made-up files: a composite key with a swapped copy, a reference with one error, repeated names, odd rows.
FILES = [
    (1, "f", "berths.csv", "port;pier;depth;kind\nA;1;9;x\nA;2;7;x\nB;1;9;y\nB;2;;y\n"),
    (2, "f", "calls.csv", "where;at;ship;port\nA;1;s1;A\nB;2;s2;B\nB;1;s3;\nA;1;s1;A\n"),
    (3, "f", "swapped.csv", "pier;port\n2;A\n1;B\n"),
    (4, "f", "ships.csv", "ship\ns1\ns2\ns4\n"),
    (5, "f", "empty.csv", "port;pier\n"),
    (6, "g", "berths.csv", "port;pier\nA;1\n"),
    (7, "g", "wide.csv", ";".join(f"c{i}" for i in range(70)) + "\n" + ";".join("A1"[i % 2] for i in range(70)) + "\n"),
    (8, "h", "ids.csv", "id;id\n" + "".join(f"{i};{i % 3}\n" for i in range(20))),
    (9, "h", "refs.csv", "r;null\n" + "".join(f"{i};null\n" for i in range(19)) + "99;\n99;x\n;x\n"),
]


def expected_dangling(sources, min_coverage=0.9):
    columns, folder = defaultdict(list), {f[0]: f[1] for f in sources}
    for fid, row_no, idx, name, value in ref.cells(sources):
        if value is not None:
            columns[fid, idx, name].append((row_no, value))
    out = []
    for (fa, ia, na), a in columns.items():
        for (fb, ib, nb), b in columns.items():
            held, own = {v for _, v in b}, {v for _, v in a}
            if fa != fb and folder[fa] == folder[fb] and len(held) == len(b) and min_coverage * len(own) <= len(own & held) < len(own):
                out += [(fa, row, ia, na, v, fb, ib, nb) for row, v in a if v not in held]
    return sorted(out, key=repr)


def expected_composites(sources):
    """Extend inclusions pair by pair, starting from every single one."""
    tables, names, folder = defaultdict(dict), {}, {f[0]: f[1] for f in sources}
    for fid, row_no, idx, name, value in ref.cells(sources):
        tables[fid].setdefault(row_no, []).append(value or "null")
        names[fid, idx] = name
    out = set()
    for r, s in itertools.permutations(tables, 2):
        if folder[r] != folder[s]:
            continue
        mine, theirs = list(tables[r].values()), list(tables[s].values())
        holds = lambda pairs: {tuple(x[a - 1] for a, _ in pairs) for x in mine} <= {tuple(x[b - 1] for _, b in pairs) for x in theirs}
        single = [(a, b) for a in range(1, len(mine[0]) + 1) for b in range(1, len(theirs[0]) + 1) if holds([(a, b)])]
        level = {(p,) for p in single}
        while level:
            grown = {x: {tuple(sorted([*x, p])) for p in single if p[0] not in {a for a, _ in x} and p[1] not in {b for _, b in x}} for x in level}
            grown = {x: {y for y in ys if holds(y)} for x, ys in grown.items()}
            out |= {(folder[r], r, s, tuple(a for a, _ in x), tuple(b for _, b in x), tuple(names[r, a] for a, _ in x), tuple(names[s, b] for _, b in x))
                    for x, ys in grown.items() if not ys and len(x) > 1}
            level = set().union(*grown.values())
    return out


def as_tuples(df):
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_handmade_files(spark):
    cells = delimited.cells(spark.createDataFrame(FILES, SCHEMA))
    for share in (0.5, 0.9):
        expected = expected_dangling(FILES, share)
        assert expected and rows(R.dangling_cells(cells, share)) == expected
    expected = expected_composites(FILES)
    assert as_tuples(R.composite_inclusions(cells)) == expected
    assert ("f", 2, 1, (1, 2), (1, 2), ("where", "at"), ("port", "pier")) in expected


def test_files_without_rows(spark):
    cells = delimited.cells(spark.createDataFrame([FILES[4]], SCHEMA))
    assert R.dangling_cells(cells).count() == 0 and R.composite_inclusions(cells).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_given_files(spark, data_root, scale):
    folder = scale_path(data_root, scale)
    local = [tuple(r) for r in read_sources(spark, folder).select("file_id", "folder", "file_name", "content").collect()]
    assert rows(R.dangling_references(spark, folder)) == expected_dangling(local)
    assert as_tuples(R.composite_foreign_keys(spark, folder)) == expected_composites(local)
