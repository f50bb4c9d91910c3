"""The list of accounts to reset against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import dump_reference as ref
import pytest
from conftest import rows, scale_path

from tabsift.plans.account_resets import find_accounts_to_reset

BUDGET = 100_000
HEADER = "ID;Name;PasswordChars;PasswordLength;Password;Hint1"


def clean(digest):
    text = (digest or "").strip().lower()
    return text if re.fullmatch("[0-9a-f]{64}", text) else None


def expected(lines, leaked):
    records, _ = ref.parse(lines)
    held, lists = defaultdict(set), defaultdict(set)
    for dump, _, rid, _, _, _, digest, _ in records:
        if rid is not None and clean(digest):
            held[dump, rid].add(clean(digest))
    for digest, name in leaked:
        lists[clean(digest)].add(name)
    solved = {r[3] for r in ref.recover(records, BUDGET)[0] if r[5] == "solved"}
    holders = defaultdict(set)
    for account, digests in held.items():
        for digest in digests:
            holders[digest].add(account)
    out = []
    for account, digests in held.items():
        found = (bool(digests & solved), len(set().union(*(lists[d] for d in digests))),
                 len(set().union(*(holders[d] for d in digests))) - 1)
        if any(found):
            out.append((*account, *found))
    return sorted(out, key=repr)


def check(spark, lines, leaked):
    got = find_accounts_to_reset(spark.createDataFrame(lines, "dump string, line_no int, line string"),
                                 spark.createDataFrame(leaked, "digest string, list_name string"), BUDGET)
    assert got.columns == ["dump", "id", "plaintext_known", "n_lists", "n_others"]
    assert rows(got) == expected(lines, leaked)
    return got.count()


def test_accounts_with_several_digests(spark):
    # Made-up accounts for the test: lines of one id that differ, shared by two, three or no others.
    a, b, c, d, e = (ref.sha(x) for x in ("AB", "BA", "long secret", "other secret", "own secret"))
    held = [(1, a), (2, a), (2, b), (3, a), (3, b), (3, c), (4, b), (4, c), (4, a), (5, c.upper()), (5, d), (6, e), (7, "none"), (8, d), (8, d)]
    lines = [("x", 1, HEADER)] + [("x", i + 2, f"{rid};N;AB;2;{digest};") for i, (rid, digest) in enumerate(held)]
    lines += [("y", 1, HEADER), ("y", 2, f"1;N;AB;2;{e[:-1]};"), ("y", 3, f"2;N;AB;2;{c};"), ("y", 4, ""), ("y", 5, f";N;AB;2;{a};")]
    leaked = [(f" {c.upper()}\t", "first"), (c, "first"), (d, "first"), (d, "second"), (None, "second"), ("-", "third"), (ref.sha("unused"), "third")]
    assert check(spark, lines, leaked) == 7
    assert check(spark, lines[:1], leaked) == 0
    check(spark, lines, [])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_accounts_of_the_tables(spark, data_root, scale):
    folder = scale_path(data_root, scale)
    read = lambda name, *cols: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*cols).collect()]
    assert check(spark, read("dump_lines", "dump", "line_no", "line"), read("breached_digests", "digest", "list_name"))
