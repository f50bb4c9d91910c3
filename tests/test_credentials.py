"""Dump parsing, candidate generators and digest recovery against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import math
import os

import dump_reference as ref
import pytest
from conftest import rows, scale_path
from tabsift.operators import recovery as R
from tabsift.operators.ranking import global_index, running_total
from tabsift.plans import credentials as C
from tabsift.sources import dumps

BUDGET = 100_000

# Golden vector: the plaintext, its digest and its rank over the residual "FG".
GOLDEN_PLAIN = "GGGFGFFFFG"
GOLDEN_DIGEST = "c4712866799881ac48ca55bf78a9540b1883ae033b52109169eb784969be09d5"
GOLDEN_HINT = "HJKGDEFBIC"
GOLDEN_HINT_DIGEST = "1582824a01c4b842e207a51e3cfc47212885e58eb147e33ea29ba212e611904d"


def local_lines(spark, d):
    return [(r.dump, r.line_no, r.line) for r in spark.read.parquet(f"{d}/dump_lines.parquet").collect()]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_parse_and_quarantine(spark, data_root, scale):
    d = scale_path(data_root, scale)
    records, quarantine = ref.parse(local_lines(spark, d))
    got = sorted(((a, b, c, e, f, g, h, list(i)) for a, b, c, e, f, g, h, i in rows(C.parse_dump_records(spark, d))),
                 key=repr)
    assert got == sorted(records, key=repr)
    assert rows(C.quarantine_dump_lines(spark, d)) == sorted(quarantine, key=repr)


def test_handmade_dump(spark):
    # Made-up dump lines for the test: quoting, a quoted empty name, a ragged
    # row, a bad id, a repeated and a conflicting record.
    a = "ABC"
    hint_b = ref.sha("CA")
    lines = [
        ("d", 1, "ID;Name;PasswordChars;PasswordLength;Password;Hint1;Hint2"),
        ("d", 2, f'1;"Ann; \\"A\\"";{a};2;{ref.sha("AC")};{hint_b};'),
        ("d", 3, f'1;"Ann; \\"A\\"";{a};2;{ref.sha("AC")};{hint_b};'),
        ("d", 4, f'2;"";  {a};2;{ref.sha("AA")};;'),
        ("d", 5, "3;short"),
        ("d", 6, f"x7;Bob;{a};2;{ref.sha('AC')};;"),
        ("d", 7, f"4;Cy;{a};2;{ref.sha('AC')};;"),
        ("d", 8, f"4;Cy;{a};3;{ref.sha('AC')};;"),
        ("d", 9, ""),
        ("d", 10, f"5;Di;{a};2;{ref.sha('ZZ')};{ref.sha('nothing')};"),
        ("d", 11, f"6;Ed;{a};;{ref.sha('AC')};;"),
    ]
    df = spark.createDataFrame([(i, d, n, l) for i, (d, n, l) in enumerate(lines)],
                               "line_id long, dump string, line_no int, line string")
    records, quarantine = ref.parse(lines)
    parsed = rows(dumps.parse_records(df))
    assert sorted(((a_, b, c, e, f, g, h, list(i)) for a_, b, c, e, f, g, h, i in parsed), key=repr) == \
        sorted(records, key=repr)
    assert rows(dumps.quarantine(df)) == sorted(quarantine, key=repr)
    got = {r.id: (r.name, r.plaintext, r.status) for r in C.recover_records(df, BUDGET).collect()}
    assert got == {1: ('Ann; "A"', "AC", "solved"), 2: ("", "AA", "solved"), 4: ("Cy", None, "conflict"),
                   5: ("Di", None, "hints_unresolved"), 6: ("Ed", None, "invalid")}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_recovery_matches_python(spark, data_root, scale):
    d = scale_path(data_root, scale)
    records, _ = ref.parse(local_lines(spark, d))
    expected, details = ref.recover(records, BUDGET)
    got = rows(C.recover_hashed_dumps(spark, d, BUDGET))
    assert got == sorted(expected, key=repr)
    excl = {(r.dump, r.id): (r.excluded, r.residual, r.n_hints, r.n_resolved)
            for r in C.hint_exclusions(spark, d, BUDGET).collect()}
    for k, v in details.items():
        assert excl[k] == v


def test_batches_and_pending(spark, small_dir):
    batches = C.recover_in_batches(spark, small_dir, batch_size=7).collect()
    results = {(r.dump, r.id): r for r in C.recover_hashed_dumps(spark, small_dir).collect()}
    order = sorted(results)
    batch_of = {k: i // 7 for i, k in enumerate(order)}
    first = {}
    for k in order:
        if results[k].status == "solved":
            first.setdefault(results[k].digest, batch_of[k])
    for r in batches:
        k = (r.dump, r.id)
        assert r.batch == batch_of[k] and r.status == results[k].status
        assert r.solved_batch == first.get(results[k].digest)
    pending = {r.batch: r.n_pending for r in C.pending_after_batches(spark.createDataFrame(batches)).collect()}
    for b in range(max(batch_of.values()) + 1):
        expect = sum(1 for k in order if min(batch_of[k], first.get(results[k].digest, batch_of[k])) > b)
        assert pending[b] == expect


def test_global_index_and_running_total(spark):
    df = spark.createDataFrame([(k % 7, k, k % 3) for k in range(200)], "a int, b int, v int")
    idx = sorted((r.a, r.b, r.row_idx) for r in global_index(df, ["a", "b"], partitions=5).collect())
    assert [i for _, _, i in idx] == list(range(200))
    run = {r.b: r.running for r in running_total(df.select("b", "v"), "b", "v", partitions=4).collect()}
    total = 0
    for b in range(200):
        total += b % 3
        assert run[b] == total


def test_shared_digests(spark, medium_dir):
    records, _ = ref.parse(local_lines(spark, medium_dir))
    recs = {}
    for dump, no, rid, name, alphabet, length, digest, hints in sorted(records, key=lambda r: (r[0], r[1])):
        if rid is not None:
            recs.setdefault((dump, rid), digest)
    groups = {}
    for (dump, rid), digest in recs.items():
        if digest is not None:
            groups.setdefault(digest, []).append(dump)
    expected = sorted(((g, len(v), len(set(v))) for g, v in groups.items() if len(v) >= 2), key=repr)
    assert rows(C.shared_digest_groups(spark, medium_dir)) == expected


def test_digest_matches_hashlib(spark):
    df = spark.createDataFrame([("façade",), ("",), ("東京",)], "t string")
    from tabsift.functions.text import sha256_hex
    got = [r.h for r in df.select(sha256_hex(df.t).alias("h")).collect()]
    assert got == [hashlib.sha256(t.encode()).hexdigest() for t in ["façade", "", "東京"]]
    assert R.MAX_CANDIDATES == 50_000_000


def test_large_alphabet_without_hints_needs_no_search(spark):
    parsed = spark.createDataFrame([("d", 2, 1, "n", "abcdefghijklm", 3, "0" * 64, [])],
                                   "dump string, line_no int, id int, name string, alphabet string, length int, digest string, hints array<string>")
    found = R.resolve_hints(R.records(parsed)).first()
    assert (found.excluded, found.residual, found.n_resolved, found.complete) == ("", "abcdefghijklm", 0, True)
