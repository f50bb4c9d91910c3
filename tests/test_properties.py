"""Property tests: random small inputs against plain Python sets."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabsift.operators import bitmaps as B
from tabsift.operators import payloads as P
from tabsift.operators.inclusion import discover_inds

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Positions cluster around word edges (0, 63, 64, 127, 128) so that bit 63 and
# word boundaries come up often.
positions = st.sets(st.one_of(st.integers(0, 200), st.sampled_from([0, 63, 64, 127, 128, 191, 192])), max_size=40)


def to_set(rows) -> set[int]:
    out = set()
    for w, word in rows:
        u = word & ((1 << 64) - 1)
        out.update(w * 64 + i for i in range(64) if u >> i & 1)
    return out


@SETTINGS
@given(a=positions, b=positions)
def test_bitmap_algebra_matches_sets(spark, a, b):
    rows_in = [("a", p) for p in a] + [("b", p) for p in b] + [("a", -1), (None, 5)]
    df = spark.createDataFrame(rows_in, "segment string, pos long")
    bm = B.build_bitmaps(df, "segment", "pos")
    left, right = bm.where("segment = 'a'"), bm.where("segment = 'b'")
    expect = {"and": a & b, "or": a | b, "xor": a ^ b, "and_not": a - b}
    for op, want in expect.items():
        assert to_set((r.word_idx, r.word) for r in B.combine(left, right, op).collect()) == want
    stats = {r.segment: r for r in B.stats(bm, "segment").collect()}
    for key, want in (("a", a), ("b", b)):
        if want:
            assert stats[key].cardinality == len(want) and stats[key].logical_length == max(want) + 1
            assert stats[key].stored_words == len({p // 64 for p in want})
        else:
            assert key not in stats


@SETTINGS
@given(members=positions, probes=st.lists(st.integers(0, 260), min_size=1, max_size=12))
def test_seek_matches_sets(spark, members, probes):
    capacity = 256
    df = spark.createDataFrame([("s", p) for p in members] or [("other", 0)], "segment string, pos long")
    bm = B.build_bitmaps(df, "segment", "pos")
    pdf = spark.createDataFrame([(i, "s", p) for i, p in enumerate(probes)], "probe_id long, segment string, pos long")
    got = {r.probe_id: tuple(r)[1:] for r in B.seek(bm, "segment", pdf, capacity, block_bits=2).collect()}
    for i, p in enumerate(probes):
        after = [x for x in members if x >= p]
        before = [x for x in members if x <= p]
        clear_after = [x for x in range(p, capacity) if x not in members]
        clear_before = [x for x in range(0, min(p, capacity - 1) + 1) if x not in members]
        prev_clear = p if p >= capacity else (max(clear_before) if clear_before else -1)
        want = (min(after) if after else -1, min(clear_after) if clear_after else -1,
                max(before) if before else -1, prev_clear)
        assert got[i] == want, (p, sorted(members))


cell = st.one_of(st.none(), st.sampled_from(["1", "2", "3", "null", "01", "x"]))


@SETTINGS
@given(t1=st.lists(st.tuples(cell, cell), max_size=6), t2=st.lists(st.tuples(cell, cell), max_size=6))
def test_inclusions_match_sets(spark, t1, t2):
    tables = {"t1": spark.createDataFrame(t1, "a string, b string"),
              "t2": spark.createDataFrame(t2, "c string, a string")}
    got = sorted(tuple(r) for r in discover_inds(tables).collect())
    values: dict[str, set] = {}
    for name, rows_in, cols in (("t1", t1, ("a", "b")), ("t2", t2, ("c", "a"))):
        for r in rows_in:
            for c, v in zip(cols, r):
                values.setdefault(c, set()).add("null" if v is None else v)
    want = sorted((x, y) for x, y in itertools.permutations(values, 2) if values[x] <= values[y])
    assert got == want


@SETTINGS
@given(data=st.lists(st.binary(max_size=60), min_size=1, max_size=6))
def test_chunks_round_trip(spark, data):
    df = spark.createDataFrame(list(enumerate(data)), "payload_id long, payload binary")
    chunks = P.chunk(df, "payload_id", "payload", size=7)
    back = {r.payload_id: bytes(r.payload) for r in P.reassemble(chunks).collect() if r.complete}
    assert back == {i: d for i, d in enumerate(data) if d}
    assert all(r.restored_equal for r in P.roundtrip(df, "payload_id", "payload", size=7).collect())
