"""Bloom filters and leak checks: filter laws, error bounds and exact matches."""

from __future__ import annotations

import math
import re

import csv_reference
import dump_reference as ref
import pytest
import xxhash
from conftest import rows, scale_path

from tabsift.operators import bloom as BF
from tabsift.plans import breaches as BR
from tabsift.plans import csv_profiling as CP


def spark_hash(text: str) -> int:
    """Spark's xxhash64 of a string: XXH64 of its UTF-8 bytes with seed 42, as a signed long."""
    h = xxhash.xxh64_intdigest(text.encode("utf-8"), seed=42)
    return h - (1 << 64) if h >= 1 << 63 else h


def bits_of(words) -> set[int]:
    out = set()
    for w, word in words:
        u = word & ((1 << 64) - 1)
        out.update(w * 64 + i for i in range(64) if u >> i & 1)
    return out


def norm(d):
    if d is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", d).lower()
    return t if re.fullmatch("[0-9a-f]{64}", t) else None


def test_hash_is_documented_xxh64(spark):
    words = ["abc", "", "東京", "deadbeef"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.h for r in df.selectExpr("xxhash64(w) AS h").collect()]
    assert got == [spark_hash(w) for w in words]


def test_small_filter_laws_merge_and_refusal(spark):
    elements = [f"e{i}" for i in range(300)]
    df = spark.createDataFrame([(e, f"l{i % 3}") for i, e in enumerate(elements)], "e string, l string")
    m = 512
    filt = BF.build(df, df.e, m)
    bits = bits_of((r.word_idx, r.word) for r in filt.collect())
    expect = {spark_hash(e) % m for e in elements}
    assert bits == expect and len(bits) <= len(elements)
    per_list = BF.build(df, df.e, m, keys=["l"])
    assert rows(BF.merge(per_list)) == rows(filt)
    other = BF.build(df, df.e, 1024, keys=["l"])
    with pytest.raises(ValueError, match="different sizes"):
        BF.merge(per_list.unionByName(other))
    probes = spark.createDataFrame([(e,) for e in elements + ["x1", "x2", None]], "e string")
    got = {r.e: r.might_contain for r in BF.probe(probes, probes.e, filt, m).collect()}
    assert all(got[e] for e in elements) and got[None] is None


def test_first_seen_collisions_and_prior(spark):
    m = 64
    data = [(i, e) for i, e in enumerate(["a", "b", "a", "c", "b", "d", None, "e", "f", "g"])]
    df = spark.createDataFrame(data, "t long, e string")
    got = {r.t: r.is_new for r in BF.first_seen(df, df.e, ["t"], m).collect()}
    seen_bits = set()
    for t, e in data:
        if e is None:
            assert got[t] is None
            continue
        b = spark_hash(e) % m
        assert got[t] == (b not in seen_bits)
        seen_bits.add(b)
    prior_df = spark.createDataFrame([("a",)], "e string")
    prior = BF.build(prior_df, prior_df.e, m)
    with_prior = {r.t: r.is_new for r in BF.first_seen(df, df.e, ["t"], m, prior=prior).collect()}
    assert with_prior[0] is False


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_breach_jobs(spark, data_root, scale):
    d = scale_path(data_root, scale)
    m = BF.BREACH_FILTER_BITS
    leaks = [(r.digest, r.list_name) for r in spark.read.parquet(f"{d}/breached_digests.parquet").collect()]
    elements = {norm(x) for x, _ in leaks} - {None}
    filt = BR.build_breach_filter(spark, d)
    bits = bits_of((r.word_idx, r.word) for r in filt.collect())
    assert bits == {spark_hash(e) % m for e in elements}
    assert {r.num_bits for r in filt.collect()} == {m}
    assert rows(BR.merge_breach_filters(spark, d)) == rows(filt)

    lines = [(r.dump, r.line_no, r.line) for r in spark.read.parquet(f"{d}/dump_lines.parquet").collect()]
    records, _ = ref.parse(lines)
    firsts = {}
    for dump, no, rid, name, alphabet, length, digest, hints in sorted(records, key=lambda r: (r[0], r[1])):
        if rid is not None:
            firsts.setdefault((dump, rid), digest)
    recs = {k: v for k, v in firsts.items() if v is not None}
    lists_of = {}
    for x, l in leaks:
        if norm(x) is not None:
            lists_of.setdefault(norm(x), set()).add(l)
    exact = sorted(((k[0], k[1], v, len(lists_of[v.strip().lower()])) for k, v in recs.items()
                    if v.strip().lower() in lists_of), key=repr)
    assert rows(BR.breached_records_exact(spark, d)) == exact

    probed = {(r.dump, r.id): r.might_be_breached for r in BR.probe_records_against_breaches(spark, d).collect()}
    assert set(probed) == set(recs)
    listed = {(a, b) for a, b, _, _ in exact}
    assert all(probed[k] for k in listed)
    negatives = [k for k in recs if k not in listed]
    bound = 1 - math.exp(-len(elements) / m) + 0.01
    if negatives:
        assert sum(probed[k] for k in negatives) / len(negatives) <= bound

    audit = BR.bloom_false_positive_audit(spark, d).collect()[0]
    assert audit.n_elements == len(elements) and audit.n_records == len(recs) and audit.n_listed == len(exact)
    assert audit.n_flagged == sum(probed.values()) and audit.n_false_positive == audit.n_flagged - audit.n_listed
    assert audit.fp_rate is None or audit.fp_rate <= bound


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_first_seen_digests(spark, data_root, scale):
    d = scale_path(data_root, scale)
    raw = spark.read.parquet(f"{d}/dump_lines.parquet").collect()
    records, _ = ref.parse([(r.dump, r.line_no, r.line) for r in raw])
    by_key = {(r.dump, r.line_no): r for r in raw}
    lines = sorted(((by_key[(dump, no)].arrived_at, by_key[(dump, no)].line_id, digest)
                    for dump, no, _, _, _, _, digest, _ in records if digest is not None))
    got = {r.line_id: r.is_new for r in BR.first_seen_digests(spark, d).collect()}
    assert set(got) == {lid for _, lid, _ in lines}
    seen, firsts, first_false = set(), 0, 0
    for _, lid, digest in lines:
        if digest in seen:
            assert got[lid] is False
        else:
            firsts += 1
            first_false += not got[lid]
        seen.add(digest)
    assert first_false / firsts <= 1 - math.exp(-len(seen) / BF.BREACH_FILTER_BITS) + 0.01


def test_orders_semijoin(spark, medium_dir):
    cust = spark.read.parquet(f"{medium_dir}/customer.parquet").collect()
    building = {str(r.c_custkey) for r in cust if r.c_mktsegment == "BUILDING"}
    orders = spark.read.parquet(f"{medium_dir}/orders.parquet").select("o_orderkey", "o_custkey").collect()
    got = {r.o_orderkey: r.might_match for r in BR.orders_customer_semijoin_bloom(spark, medium_dir).collect()}
    assert len(got) == len(orders)
    others = 0
    flagged = 0
    for o in orders:
        if o.o_custkey is None:
            assert got[o.o_orderkey] is None
        elif str(o.o_custkey) in building:
            assert got[o.o_orderkey] is True
        else:
            others += 1
            flagged += got[o.o_orderkey]
    assert flagged / others <= 1 - math.exp(-len(building) / BR.CUSTOMER_FILTER_BITS) + 0.02


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approximate_inds_cover_exact(spark, data_root, scale):
    d = scale_path(data_root, scale)
    approx = set(rows(CP.csv_approximate_inds(spark, d)))
    exact = set(rows(CP.csv_folder_inds(spark, d)))
    assert exact <= approx
    local = [tuple(r) for r in CP.read_sources(spark, d).select("file_id", "folder", "file_name", "content").collect()]
    sets, _, _ = csv_reference.column_values(local)
    for folder, a, b in approx - exact:
        bits = lambda c: {spark_hash(v) % CP.SCREEN_FILTER_BITS for v in sets[folder][c]}
        assert bits(a) <= bits(b)
