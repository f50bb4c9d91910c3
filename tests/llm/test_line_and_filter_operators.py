"""Line removal and the filter audit against plain-Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from conftest import scale_path

from tabsift.llm import repeated_lines
from tabsift.llm.filter_audit import filter_interaction_report, filter_interactions, positional_counts
from tabsift.llm.repeated_lines import PerfectHash, drop_repeated_lines, repeated_line_report

SPACE = " \t\n\v\f\r"
#: The other columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, part string, shard long, fails int, digest string, good boolean, n long"


def made_up_lines() -> list[str | None]:
    """Texts whose lines recur in other cases and with other white space around them, and odd ones."""
    rng = random.Random(11)
    lines = ["".join(rng.choices("aB é\tz", k=rng.randint(0, 30))) for _ in range(80)]
    dress = lambda x: rng.choice(["", " ", "\t ", "\r"]) + rng.choice([x, x.swapcase(), x]) + rng.choice(["", " \v", "\f"])
    texts = ["\n".join(dress(rng.choice(lines)) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    return [*texts, None, "", "\n", "\n\n", "same line here\nsame line here", "Same Line Here\nother", "é" * 9, "é" * 9, "é" * 10, "É" * 10, "é" * 10,
            "long line " * 4000, "x\n" + "long line " * 4000, "a\x1cb c d e\x85fgh", "A\x1cB c d e\x85fgh"]


def line_key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def expected_lines(texts: dict[int, str | None], least_docs: int = 2) -> dict[int, tuple[int, int, str]]:
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        stays = [x for x in lines if len(k := line_key(x)) < 10 or len(holders[k]) < least_docs or min(holders[k]) == i]
        out[i] = (len(lines), len(lines) - len(stays), "\n".join(stays))
    return out


@pytest.mark.parametrize("least_docs", [2, 4])
def test_repeated_lines(spark, monkeypatch, least_docs):
    monkeypatch.setattr(repeated_lines, "SHARD_BYTES", 30_000)
    monkeypatch.setattr(repeated_lines, "PART_BYTES", 20_000)
    texts = dict(enumerate(made_up_lines()))
    docs = spark.createDataFrame([(i, t, None, "x", 1, 2, None, None, 3) for i, t in texts.items()], SCHEMA)
    found = drop_repeated_lines(docs.repartition(3), least_docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in found} == expected_lines(texts, least_docs)
    assert len(found) == len(texts) and sum(r.n_dropped for r in found) > 20


def test_lines_of_rows_without_or_with_shared_ids(spark):
    rows = [(None, "a line of some length"), (5, "a line of some length\nx"), (5, "a line of some length"), (7, "A line of some length"), (None, None)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_dropped, r.kept_text) for r in found) == [
        (0, 0, ""), (0, 0, "a line of some length"), (5, 0, "a line of some length"), (5, 0, "a line of some length\nx"), (7, 1, "")]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_perfect_hash_is_minimal_and_survives_storage():
    keys = np.random.default_rng(3).integers(0, 2**63, 5000, dtype=np.uint64)
    known = PerfectHash.build(keys)
    assert sorted(known.numbers(keys)) == list(range(5000))
    again = PerfectHash.from_bytes(*known.to_bytes())
    assert (again.numbers(keys) == known.numbers(keys)).all()
    assert len(PerfectHash.from_bytes(*PerfectHash.build(keys[:0]).to_bytes()).numbers(keys)) == 5000


def test_positional_counts():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 4, 5, 8, 100, 1001):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert positional_counts(words).tolist() == [sum(int(w) >> k & 1 for w in words) for k in range(32)]


def audit_texts() -> dict[int, tuple[str | None, str | None]]:
    """Made-up texts that fail every mix of the filters, with copies across languages."""
    rng, out = random.Random(2), []
    for _ in range(150):
        n, pool = rng.choice([20, 99, 100, 130]), rng.choice([40, 100, 5000])
        words = [f"w{rng.randrange(pool)}" for _ in range(n)]
        if rng.random() < 0.4:
            words = [w.upper() * 3 for w in words]
        if rng.random() < 0.3:
            words[3] = rng.choice("#$%&*|")
        out.append((" ".join(words), rng.choice(["en", "fr", None, ""])))
    out += [(out[k][0], rng.choice(["en", "de"])) for k in (3, 3, 3, 60, 70)] + [(None, "en"), ("", "fr"), ("É" * 10 + "A", "de"), ("word " * 9000, "de")]
    rng.shuffle(out)
    return dict(enumerate(out))


def expected_audit(texts: dict, good: set[int], toxic: set[int]) -> set[tuple]:
    """Apply the filters one after the other in every order."""
    fails, seen = {}, set()
    for i, (text, _) in sorted(texts.items()):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
               "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        fails[i] = {k for k, v in bad.items() if v}
    out = set()
    for part in {p or "" for _, p in texts.values()}:
        rows, own, shares = [], [i for i, (_, p) in texts.items() if (p or "") == part], Counter()
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, start=1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                shares[name] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), sum(name in fails[i] for i in own) - len(gone),
                             sum(fails[i] == {name} for i in own), len(gone & good), len(gone & toxic), name))
        out |= {(*row, shares[name]) for *row, name in rows}
    return out


def test_filter_interactions(spark):
    texts = audit_texts()
    good, toxic = set(range(0, 160, 3)), set(range(0, 160, 7))
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 2, None, None, 3) for i, (t, lang) in texts.items()], SCHEMA)
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in range(150)] + [(9999, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_interactions(docs.repartition(3), labels)
    assert found.columns[:3] == ["part", "filter_order", "step"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 600 * 4
    assert set(rows) == expected_audit(texts, {x for x in good if x < 150}, {x for x in toxic if x < 150})
    assert filter_interactions(docs.limit(0), labels).count() == 0


def test_reports_on_tables_with_odd_rows(spark, data_root):
    folder = scale_path(data_root, "odd")
    texts = {r.doc_id: (r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    lines = expected_lines({i: t for i, (t, _) in texts.items()})
    assert {r.doc_id: tuple(r)[1:4] for r in repeated_line_report(spark, folder).collect()} == {
        i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in lines.items()}
    marks = spark.read.parquet(f"{folder}/labels.parquet").collect()
    audit = expected_audit(texts, {r.doc_id for r in marks if r.quality == 1}, {r.doc_id for r in marks if r.toxic == 1})
    assert {tuple(r) for r in filter_interaction_report(spark, folder).collect()} == audit
