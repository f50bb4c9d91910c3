"""Bitmap tables: algebra, seeks and change logs against DuckDB and plain Python."""

from __future__ import annotations

import bisect
import os

import pytest
from conftest import duck_views, rows, scale_path

from tabsift.operators import bitmaps as B
from tabsift.plans import segments as S

SEG_TABLES = ["segment_members", "segment_ranges", "segment_changes", "membership_probes", "orders", "events"]


def to_word(bits) -> int:
    w = sum(1 << b for b in set(bits))
    return w - (1 << 64) if w >= 1 << 63 else w


def words_of(positions: dict) -> list[tuple]:
    out = []
    for k, ps in positions.items():
        by_word: dict[int, set] = {}
        for p in ps:
            by_word.setdefault(p // 64, set()).add(p % 64)
        out.extend((k, w, to_word(bits)) for w, bits in by_word.items())
    return sorted(out, key=repr)


def bitmap_df(spark, positions: dict):
    return spark.createDataFrame(words_of(positions), "segment string, word_idx long, word long")


A = {0, 5, 63, 64}
B_SET = {5, 64, 100}


def test_fixture_algebra_and_stats(spark):
    bm = bitmap_df(spark, {"A": A, "B": B_SET})
    a, b = bm.where("segment = 'A'"), bm.where("segment = 'B'")
    expect = {"and": A & B_SET, "or": A | B_SET, "xor": A ^ B_SET, "and_not": A - B_SET}
    for op, positions in expect.items():
        got = sorted(tuple(r) for r in B.combine(a, b, op).collect())
        assert got == [(w, x) for _, w, x in words_of({"k": positions})], op
    st = {r.segment: (r.cardinality, r.logical_length, r.stored_words) for r in B.stats(bm, "segment").collect()}
    assert st["A"] == (4, 65, 2)
    assert sorted(r.pos for r in B.positions(bm, "segment").where("segment = 'A'").collect()) == sorted(A)


def test_fixture_seek_edges(spark):
    bm = bitmap_df(spark, {"A": A})
    probes = spark.createDataFrame([(1, "A", 6), (2, "A", 65), (3, "A", 63), (4, "A", 128), (5, "A", 62),
                                    (6, "A", 200), (7, "A", 64), (8, "A", 0)],
                                   "probe_id long, segment string, pos long")
    got = {r.probe_id: r for r in B.seek(bm, "segment", probes, capacity=128).collect()}
    assert got[1].next_set == 63 and got[2].next_set == -1
    assert got[3].next_clear == 65 and got[4].next_clear == -1
    assert got[5].prev_set == 5 and got[6].prev_set == 64
    assert got[7].prev_clear == 62 and got[8].prev_clear == -1 and got[6].prev_clear == 200


def brute_seek(positions: dict, probes, capacity):
    out = []
    for pid, seg, pos in probes:
        if seg is None or pos is None or pos < 0:
            continue
        ps = sorted(positions.get(seg, ()))
        pset = set(ps)
        i = bisect.bisect_left(ps, pos)
        next_set = ps[i] if i < len(ps) else -1
        j = bisect.bisect_right(ps, pos)
        prev_set = ps[j - 1] if j > 0 else -1
        q = pos
        while q < capacity and q in pset:
            q += 1
        next_clear = q if q < capacity else -1
        if pos >= capacity:
            prev_clear = pos
        else:
            q = pos
            while q >= 0 and q in pset:
                q -= 1
            prev_clear = q
        out.append((pid, next_set, next_clear, prev_set, prev_clear))
    return sorted(out, key=repr)


def test_seek_with_full_word_runs_and_blocks(spark):
    # Runs of full words crossing the small block size used here, plus gaps.
    positions = {"s": set(range(60, 64 * 40 + 3)) | {5000, 70000} | set(range(64 * 100, 64 * 102))}
    bm = bitmap_df(spark, positions)
    probe_pos = [0, 59, 60, 61, 63, 64, 100, 2500, 2561, 2562, 2563, 4999, 5000, 5001, 6399, 6400, 6500, 6527,
                 6528, 69999, 70000, 70001, 1 << 20]
    probes = [(i, "s", p) for i, p in enumerate(probe_pos)] + [(900, "ghost", 7), (901, None, 3), (902, "s", -1)]
    pdf = spark.createDataFrame(probes, "probe_id long, segment string, pos long")
    expected = brute_seek(positions, probes, 1 << 19)
    for block_bits in (3, 16):
        assert rows(B.seek(bm, "segment", pdf, capacity=1 << 19, block_bits=block_bits)) == expected


def read_local(spark, d, table):
    return [r.asDict() for r in spark.read.parquet(os.path.join(d, f"{table}.parquet")).collect()]


def brute_changes(members, changes):
    state: dict[str, set] = {}
    for m in members:
        if m["segment"] is not None and m["member_pos"] is not None and m["member_pos"] >= 0:
            state.setdefault(m["segment"], set()).add(m["member_pos"])
    seen, log, rejected = set(), [], []
    for c in changes:
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        op = c["op"]
        if op not in ("set", "clear", "flip", "clear_all") or c["segment"] is None:
            rejected.append(c["change_id"])
            continue
        if op != "clear_all" and (c["pos"] is None or c["pos"] < 0):
            rejected.append(c["change_id"])
            continue
        log.append(c)
    log.sort(key=lambda c: (c["changed_at"], c["change_id"]))
    for c in log:
        bits = state.setdefault(c["segment"], set())
        if c["op"] == "clear_all":
            bits.clear()
        elif c["op"] == "set":
            bits.add(c["pos"])
        elif c["op"] == "clear":
            bits.discard(c["pos"])
        else:
            bits ^= {c["pos"]}
    return state, sorted(rejected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_change_log_and_seeks_match_python(spark, data_root, scale):
    d = scale_path(data_root, scale)
    members = read_local(spark, d, "segment_members")
    changes = read_local(spark, d, "segment_changes")
    state, rejected = brute_changes(members, changes)
    assert rows(S.changed_segment_bitmaps(spark, d)) == words_of(state)
    assert sorted(r.change_id for r in S.rejected_segment_changes(spark, d).collect()) == rejected
    assert rows(S.list_set_positions(spark, d)) == sorted(((k, p) for k, ps in state.items() for p in ps), key=repr)
    probes = [(p["probe_id"], p["segment"], p["pos"]) for p in read_local(spark, d, "membership_probes")]
    current = sorted(((pid, None if seg is None or pos is None else (pos >= 0 and pos in state.get(seg, ())))
                      for pid, seg, pos in probes), key=repr)
    assert rows(S.probe_membership_current(spark, d)) == current
    base: dict[str, set] = {}
    for m in members:
        if m["segment"] is not None and m["member_pos"] is not None and m["member_pos"] >= 0:
            base.setdefault(m["segment"], set()).add(m["member_pos"])
    assert rows(S.seek_nearest_bits(spark, d)) == brute_seek(base, probes, S.SEEK_CAPACITY)


SQL_JOBS = [
    (S.segment_bitmaps, S.SEGMENT_BITMAPS_SQL),
    (S.probe_membership, S.PROBE_MEMBERSHIP_SQL),
    (S.combine_segment_pairs, S.COMBINE_SEGMENT_PAIRS_SQL),
    (S.compare_segments, S.COMPARE_SEGMENTS_SQL),
    (S.segment_bitmap_stats, S.SEGMENT_BITMAP_STATS_SQL),
    (S.segment_overlap_counts, S.SEGMENT_OVERLAP_COUNTS_SQL),
    (S.range_bitmaps, S.RANGE_BITMAPS_SQL),
    (S.segment_bitmaps_with_ranges, S.SEGMENT_BITMAPS_WITH_RANGES_SQL),
    (S.orders_status_bitmaps, S.ORDERS_STATUS_BITMAPS_SQL),
    (S.event_type_user_bitmaps, S.EVENT_TYPE_USER_BITMAPS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_jobs_match_duckdb(spark, data_root, scale, job, sql):
    d = scale_path(data_root, scale)
    con = duck_views(d, SEG_TABLES)
    assert rows(job(spark, d)) == sorted(con.execute(sql).fetchall(), key=repr)


def test_long_ranges_are_spelled_out_in_blocks(spark):
    edge = 64 << B.RANGE_BLOCK_BITS
    ranges = spark.createDataFrame([("a", edge - 65, edge + 1), ("a", 3 * edge, 5 * edge), ("b", 0, 1)], "segment string, lo long, hi long")
    sizes = {r.segment: (r.cardinality, r.stored_words) for r in B.stats(B.ranges_to_bitmaps(ranges, "segment", "lo", "hi"), "segment").collect()}
    assert sizes == {"a": (66 + 2 * edge, 3 + (2 << B.RANGE_BLOCK_BITS)), "b": (1, 1)}
