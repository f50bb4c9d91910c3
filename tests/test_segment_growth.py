"""Daily growth of segments against a replay of the change log in plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from conftest import rows, scale_path

from tabsift.operators.bitmaps import apply_changes, build_bitmaps, daily_growth, stats
from tabsift.plans import segments
from tabsift.sources.tables import read_table

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
CHANGES = "change_id long, segment string, pos long, op string, changed_at timestamp"


def replay(members, changes) -> list[tuple]:
    held: dict[str, set] = {}
    for segment, pos in members:
        if segment is not None and pos is not None and pos >= 0:
            held.setdefault(segment, set()).add(pos)
    held = {s: set(x) for s, x in held.items()}
    days, once = {}, {c[0]: c for c in changes}
    for _, segment, pos, op, at in sorted(once.values(), key=lambda c: (c[4], c[0])):
        if segment is None or op not in ("set", "clear", "flip", "clear_all") or (op != "clear_all" and (pos is None or pos < 0)):
            continue
        own = held.setdefault(segment, set())
        days.setdefault((segment, at.date()), [set(own), None])
        if op == "clear_all":
            own.clear()
        elif op == "set" or (op == "flip" and pos not in own):
            own.add(pos)
        else:
            own.discard(pos)
        days[segment, at.date()][1] = set(own)
    return sorted(((s, d, len(b), len(b - a), len(a - b)) for (s, d), (a, b) in days.items()), key=repr)


@pytest.mark.parametrize("seed", range(3))
def test_random_change_logs(spark, seed):
    rng = random.Random(seed)
    members = [(rng.choice(["a", "b", None]), rng.choice([-1, None, *range(70)])) for _ in range(60)]
    changes = []
    for i in range(500):
        op = rng.choices(["set", "clear", "flip", "clear_all", "Set", None], [9, 9, 12, 1, 1, 1])[0]
        pos = None if op == "clear_all" else rng.choice([*range(66), 130, -1, None])
        changes.append((i, rng.choice(["a", "b", "new", None]), pos, op, START + timedelta(hours=rng.randrange(200))))
    changes += changes[:20]
    log = spark.createDataFrame(changes, CHANGES)
    bitmaps = build_bitmaps(spark.createDataFrame(members, "segment string, pos long"), "segment", "pos")
    found = daily_growth(bitmaps, log)
    assert found.columns == ["segment", "day", "n_members", "n_joined", "n_left"]
    assert rows(found) == replay(members, changes)


def test_no_changes(spark):
    bitmaps = build_bitmaps(spark.createDataFrame([("a", 1)], "segment string, pos long"), "segment", "pos")
    assert daily_growth(bitmaps, spark.createDataFrame([], CHANGES)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_given_change_log(spark, data_root, scale):
    folder = scale_path(data_root, scale)
    members, log = read_table(spark, folder, "segment_members"), read_table(spark, folder, "segment_changes")
    found = rows(segments.segment_daily_growth(spark, folder))
    changes = [tuple(r) for r in log.select("change_id", "segment", "pos", "op", "changed_at").collect()]
    assert found == replay([tuple(r) for r in members.select("segment", "member_pos").collect()], changes)
    last = {s: n for s, _, n, _, _ in sorted(found, key=lambda r: (r[0], r[1]))}
    sizes = dict(rows(stats(apply_changes(segments.segment_bitmaps(spark, folder), log), "segment").select("segment", "cardinality")))
    assert last == {s: sizes.get(s, 0) for s in last}
