"""Chunking and reassembly of payloads against plain Python."""

from __future__ import annotations


import pytest
from conftest import rows, scale_path

from tabsift.operators import payloads as P
from tabsift.plans import transfers as T

SIZE = P.CHUNK_BYTES


def brute_chunks(items):
    out = []
    for pid, data in items:
        if not data:
            continue
        n = -(-len(data) // SIZE)
        out.extend((pid, j, n, bytes(data[j * SIZE:(j + 1) * SIZE])) for j in range(n))
    return sorted(out, key=repr)


def brute_reassemble(chunk_rows):
    by_id: dict = {}
    for pid, idx, n, data in set((r[0], r[1], r[2], bytes(r[3])) for r in chunk_rows):
        by_id.setdefault(pid, []).append((idx, n, data))
    status, gaps = [], []
    for pid, items in by_id.items():
        stated = sorted({n for _, n, _ in items})
        k = max(stated)
        versions: dict[int, set] = {}
        for idx, _, data in items:
            versions.setdefault(idx, set()).add(data)
        received = sorted(versions)
        conflicting = sorted(i for i, v in versions.items() if len(v) > 1)
        complete = len(stated) == 1 and k >= 1 and received == list(range(k)) and not conflicting
        payload = b"".join(next(iter(versions[i])) for i in range(k)) if complete else None
        status.append((pid, complete, stated[0] if len(stated) == 1 else None, len(received), payload))
        if not complete:
            missing = sorted(set(range(k)) - set(received))
            out_of_range = [i for i in received if i < 0 or i >= k]
            gaps.append((pid, missing, conflicting, out_of_range, stated))
    return sorted(status, key=repr), sorted(gaps, key=repr)


def as_bytes(rs):
    return sorted((tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in rs), key=repr)


def test_boundaries_and_multibyte(spark):
    text = ("ä" * 6000).encode("utf-8")
    items = [(1, b""), (2, b"x" * SIZE), (3, b"y" * (SIZE + 1)), (4, b"z" * (2 * SIZE)), (5, text), (6, None),
             (7, b"Hello World, this is 31 chars.!")]
    df = spark.createDataFrame(items, "payload_id long, payload binary")
    got = as_bytes(P.chunk(df, "payload_id", "payload").collect())
    assert got == brute_chunks(items)
    counts = {}
    for pid, _, n, _ in got:
        counts[pid] = n
    assert counts == {2: 1, 3: 2, 4: 2, 5: 2, 7: 1}
    check = {r.payload_id: (r.n_chunks, r.restored_equal) for r in P.roundtrip(df, "payload_id", "payload").collect()}
    assert check == {1: (0, True), 2: (1, True), 3: (2, True), 4: (2, True), 5: (2, True), 7: (1, True)}


def test_damaged_transfers(spark):
    # Made-up received chunks: shuffled, missing, repeated, conflicting and miscounted.
    rows_in = [(1, 1, 2, b"b"), (1, 0, 2, b"a"), (1, 0, 2, b"a"),
               (2, 0, 3, b"a"), (2, 2, 3, b"c"),
               (3, 0, 2, b"a"), (3, 0, 2, b"A"), (3, 1, 2, b"b"),
               (4, 0, 2, b"a"), (4, 1, 3, b"b"),
               (5, 0, 1, b"a"), (5, 1, 1, b"b"), (5, -1, 1, b"c")]
    df = spark.createDataFrame(rows_in, "payload_id long, chunk_idx int, n_chunks int, chunk binary")
    status, gaps = brute_reassemble(rows_in)
    assert as_bytes(P.reassemble(df).collect()) == status
    assert rows(P.gaps(df)) == gaps
    assert [r for r in status if r[1]] == [(1, True, 2, 2, b"ab")]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tables_match_python(spark, data_root, scale):
    d = scale_path(data_root, scale)
    payloads = [(r.payload_id, r.payload) for r in spark.read.parquet(f"{d}/payloads.parquet").collect()]
    assert as_bytes(T.chunk_payloads(spark, d).collect()) == brute_chunks(payloads)
    assert all(r.restored_equal for r in T.payload_roundtrip_check(spark, d).collect())
    assert T.payload_roundtrip_check(spark, d).count() == sum(1 for _, p in payloads if p is not None)
    received = [tuple(r) for r in spark.read.parquet(f"{d}/payload_chunks.parquet")
                .select("payload_id", "chunk_idx", "n_chunks", "chunk").collect()]
    status, gaps = brute_reassemble(received)
    assert as_bytes(T.reassemble_payload_chunks(spark, d).collect()) == status
    assert rows(T.transfer_gaps(spark, d)) == gaps
    docs = [(r.doc_id, r.text.encode("utf-8") if r.text is not None else None)
            for r in spark.read.parquet(f"{d}/documents.parquet").collect()]
    assert as_bytes(T.chunk_documents_text(spark, d).collect()) == brute_chunks(docs)


def test_write_reassembled(spark, small_dir, tmp_path):
    result = T.reassemble_payload_chunks(spark, small_dir)
    T.write_reassembled(result, str(tmp_path / "ok"), str(tmp_path / "bad"))
    n_ok = spark.read.parquet(str(tmp_path / "ok")).count()
    n_bad = spark.read.parquet(str(tmp_path / "bad")).count()
    assert n_ok + n_bad == result.count()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sql_statements(spark, data_root, scale):
    from conftest import duck_views
    d = scale_path(data_root, scale)
    con = duck_views(d, ["payloads", "payload_chunks"])
    assert rows(T.payload_roundtrip_check(spark, d)) == sorted(con.execute(T.PAYLOAD_ROUNDTRIP_SQL).fetchall(), key=repr)
    assert rows(T.transfer_gaps(spark, d)) == sorted(con.execute(T.TRANSFER_GAPS_SQL).fetchall(), key=repr)
