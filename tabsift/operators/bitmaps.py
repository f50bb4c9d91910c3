"""Bitmap indexes stored as tables of 64-bit words.

A bitmap table holds, per key, the set of non-negative positions as rows
``(key, word_idx, word)``: position ``p`` is bit ``p mod 64`` of word
``p div 64``, least significant bit first, so bit 63 makes a word negative.
Only non-zero words are stored. Every operation is a join on
``(key, word_idx)`` or an aggregation of words; positions are never
materialized except where a job asks for them.

Words of one key spread over many partitions (the shuffle key is
``(key, word_idx)``), so a key holding a third of all positions still splits
across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.bits import bits_from, bits_through, highest_bit, lowest_bit, set_offsets, single_bit
from tabsift.operators.asof import DEFAULT_BLOCK_BITS, next_point, prev_point
from tabsift.operators.joins import broadcast_if_small

WORD_COLS = ["word_idx", "word"]

#: Ranges are spelled out in blocks of 2**16 words.
RANGE_BLOCK_BITS = 16


def build_bitmaps(df: DataFrame, key: str, pos: str, key_alias: str | None = None) -> DataFrame:
    """One bit per valid row: NULL keys and NULL or negative positions are skipped.

    Repeated rows set a bit once (``bit_or``); aggregation combines map-side,
    so duplicates cost no shuffle volume.
    """
    out_key = key_alias or key
    valid = df.where(F.col(key).isNotNull() & F.col(pos).isNotNull() & (F.col(pos) >= 0))
    words = valid.select(F.col(key).alias(out_key), F.shiftright(F.col(pos), 6).alias("word_idx"),
                         single_bit(F.col(pos).bitwiseAND(63)).alias("bit"))
    return words.groupBy(out_key, "word_idx").agg(F.bit_or("bit").alias("word"))


def ranges_to_bitmaps(df: DataFrame, key: str, lo: str, hi: str, key_alias: str | None = None) -> DataFrame:
    """Bitmaps from half-open ranges ``[lo, hi)``.

    ``lo = hi`` sets nothing; NULL key or ``hi``, negative ``lo`` and
    ``hi < lo`` are skipped. Each range becomes one row per word it touches,
    with edge masks for its first and last word. Rows are made by blocks of words,
    as the words of one very long range would not fit in an array.
    """
    out_key = key_alias or key
    valid = df.where(F.col(key).isNotNull() & F.col(hi).isNotNull() & F.col(lo).isNotNull()
                     & (F.col(lo) >= 0) & (F.col(hi) > F.col(lo)))
    first = F.shiftright(F.col(lo), 6)
    last = F.shiftright(F.col(hi) - 1, 6)
    blocks = valid.select(F.col(key).alias(out_key), F.col(lo).alias("lo"), (F.col(hi) - 1).alias("top"), first.alias("first"), last.alias("last"),
                          F.explode(F.sequence(F.shiftright(first, RANGE_BLOCK_BITS), F.shiftright(last, RANGE_BLOCK_BITS))).alias("block"))
    start = F.shiftleft("block", RANGE_BLOCK_BITS)
    spans = blocks.select(out_key, "lo", "top", F.explode(F.sequence(
        F.greatest("first", start), F.least("last", start + (1 << RANGE_BLOCK_BITS) - 1))).alias("word_idx"))
    low_edge = F.when(F.col("word_idx") == F.shiftright(F.col("lo"), 6), F.col("lo").bitwiseAND(63)).otherwise(0)
    high_edge = F.when(F.col("word_idx") == F.shiftright(F.col("top"), 6), F.col("top").bitwiseAND(63)).otherwise(63)
    masks = spans.select(out_key, "word_idx", bits_from(low_edge).bitwiseAND(bits_through(high_edge)).alias("bit"))
    return masks.groupBy(out_key, "word_idx").agg(F.bit_or("bit").alias("word"))


def union_bitmaps(key: str, *bitmaps: DataFrame) -> DataFrame:
    """Union of bitmap tables with the same key column."""
    stacked = bitmaps[0].select(key, *WORD_COLS)
    for other in bitmaps[1:]:
        stacked = stacked.unionByName(other.select(key, *WORD_COLS))
    return stacked.groupBy(key, "word_idx").agg(F.bit_or("word").alias("word"))


def combine(a: DataFrame, b: DataFrame, op: str) -> DataFrame:
    """Word-wise ``and``, ``or``, ``xor`` or ``and_not`` of two single-key bitmaps.

    Input and output are ``(word_idx, word)``; zero result words are dropped.
    ``and`` needs only shared words (inner join), ``and_not`` only A's words
    (left join), ``or`` and ``xor`` all words (full join).
    """
    left = a.select("word_idx", F.col("word").alias("wa"))
    right = b.select("word_idx", F.col("word").alias("wb"))
    zero = F.lit(0).cast("long")
    wa, wb = F.coalesce(F.col("wa"), zero), F.coalesce(F.col("wb"), zero)
    if op == "and":
        joined, word = left.join(right, "word_idx"), wa.bitwiseAND(wb)
    elif op == "or":
        joined, word = left.join(right, "word_idx", "full"), wa.bitwiseOR(wb)
    elif op == "xor":
        joined, word = left.join(right, "word_idx", "full"), wa.bitwiseXOR(wb)
    elif op == "and_not":
        joined, word = left.join(right, "word_idx", "left"), wa.bitwiseAND(F.bitwise_not(wb))
    else:
        raise ValueError(f"unknown bitmap operation {op!r}")
    return joined.select("word_idx", word.alias("word")).where(F.col("word") != 0)


def compare_pairs(bitmaps: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """``intersects`` and ``equal`` for each listed pair ``(a, b)`` of keys.

    The words of each side are matched on ``(a, b, word_idx)`` with a full
    join, so equality sees words present on one side only. A pair of keys
    without bitmaps is equal and does not intersect.
    """
    sides = bitmaps.select(F.col(key).alias("k"), *WORD_COLS)
    a_words = pairs.join(sides.withColumnRenamed("k", "a").withColumnRenamed("word", "wa"), "a")
    b_words = pairs.join(sides.withColumnRenamed("k", "b").withColumnRenamed("word", "wb"), "b")
    matched = a_words.join(b_words, ["a", "b", "word_idx"], "full")
    zero = F.lit(0).cast("long")
    wa, wb = F.coalesce(F.col("wa"), zero), F.coalesce(F.col("wb"), zero)
    verdict = matched.groupBy("a", "b").agg(
        F.bool_or(wa.bitwiseAND(wb) != 0).alias("intersects"),
        F.bool_and(wa == wb).alias("equal"))
    return pairs.join(verdict, ["a", "b"], "left").select(
        "a", "b", F.coalesce("intersects", F.lit(False)).alias("intersects"),
        F.coalesce("equal", F.lit(True)).alias("equal"))


def stats(bitmaps: DataFrame, key: str) -> DataFrame:
    """Cardinality, logical length (top set bit + 1) and stored words per key."""
    top = F.col("word_idx") * 64 + highest_bit(F.col("word")) + 1
    return bitmaps.groupBy(key).agg(
        F.sum(F.bit_count("word")).cast("long").alias("cardinality"),
        F.max(top).cast("long").alias("logical_length"),
        F.count(F.lit(1)).cast("long").alias("stored_words"))


def positions(bitmaps: DataFrame, key: str) -> DataFrame:
    """One row per key and set position."""
    offsets = bitmaps.select(key, "word_idx", F.explode(set_offsets(F.col("word"))).alias("offset"))
    return offsets.select(key, (F.col("word_idx") * 64 + F.col("offset")).alias("pos"))


def membership(bitmaps: DataFrame, key: str, probes: DataFrame, probe_id: str = "probe_id",
               probe_key: str = "segment", probe_pos: str = "pos") -> DataFrame:
    """Whether each probe's position is set in its key's bitmap.

    NULL when the key or position is NULL; false for a negative position, an
    unknown key or a clear bit. One left join on ``(key, word_idx)``; probes
    never shuffle with more than one word each.
    """
    p = probes.select(F.col(probe_id).alias("probe_id"), F.col(probe_key).alias("k"), F.col(probe_pos).alias("p"))
    p = p.withColumn("word_idx", F.when(F.col("p") >= 0, F.shiftright(F.col("p"), 6)))
    words = bitmaps.select(F.col(key).alias("k"), *WORD_COLS)
    joined = p.join(words, ["k", "word_idx"], "left")
    hit = F.coalesce(F.bit_get(F.col("word"), F.col("p").bitwiseAND(63).cast("int")) == 1, F.lit(False))
    member = F.when(F.col("k").isNull() | F.col("p").isNull(), F.lit(None).cast("boolean")) \
        .when(F.col("p") < 0, F.lit(False)).otherwise(hit)
    return joined.select(F.col("probe_id"), member.alias("member"))


def overlap_counts(bitmaps: DataFrame, key: str) -> DataFrame:
    """Shared and united positions for every pair of keys that share a position.

    Positions are grouped by the exact set of keys holding them; each
    distinct set is counted once and only its pairs are emitted, weighted by
    the count. The per-position sets are bounded by the number of keys, and
    the distinct sets are far fewer than positions, so pairs are generated
    per distinct set rather than per position.
    """
    pos = positions(bitmaps, key)
    holders = pos.groupBy("pos").agg(F.array_sort(F.collect_set(key)).alias("ks"))
    sets = holders.where(F.size("ks") >= 2).groupBy("ks").agg(F.count(F.lit(1)).alias("n"))
    pairs = sets.select("n", F.posexplode("ks").alias("i", "a"), "ks").select(
        "n", "a", F.explode(F.slice("ks", F.col("i") + 2, F.size("ks"))).alias("b"))
    common = pairs.groupBy("a", "b").agg(F.sum("n").cast("long").alias("n_common"))
    card = stats(bitmaps, key).select(F.col(key).alias("k"), "cardinality")
    ca = card.withColumnRenamed("k", "a").withColumnRenamed("cardinality", "ca")
    cb = card.withColumnRenamed("k", "b").withColumnRenamed("cardinality", "cb")
    out = common.join(ca, "a").join(cb, "b")
    return out.select("a", "b", "n_common", (F.col("ca") + F.col("cb") - F.col("n_common")).alias("n_union"))


#: Change operations, compared exactly.
BIT_OPS = ("set", "clear", "flip")
CLEAR_ALL = "clear_all"


def classify_changes(changes: DataFrame, key: str = "segment") -> DataFrame:
    """Deduplicate a change log by ``change_id`` and mark rows that are ignored.

    Adds ``reason``: NULL for an applicable change, else ``'unknown_op'``,
    ``'null_segment'`` or ``'bad_pos'``. Rows with equal ``change_id`` are
    copies, so one of each is kept.
    """
    once = changes.dropDuplicates(["change_id"])
    op = F.col("op")
    reason = (F.when(op.isNull() | ~op.isin(*BIT_OPS, CLEAR_ALL), F.lit("unknown_op"))
              .when(F.col(key).isNull(), F.lit("null_segment"))
              .when(op.isin(*BIT_OPS) & (F.col("pos").isNull() | (F.col("pos") < 0)), F.lit("bad_pos")))
    return once.withColumn("reason", reason)


def apply_changes(bitmaps: DataFrame, changes: DataFrame, key: str = "segment") -> DataFrame:
    """Apply set, clear, flip and clear_all in ``(changed_at, change_id)`` order.

    Changes come after all stored words. The result equals an ordered replay,
    computed with aggregations only:

    * the last ``clear_all`` of a key empties its stored words and voids every
      earlier change of that key;
    * for each bit, the last ``set``/``clear`` after that fixes its value, and
      the parity of the flips after it inverts the value;
    * a bit with no later ``set``/``clear`` is its stored value (or clear after
      a ``clear_all``) inverted by the parity of its flips.

    Every step is a map-side combined aggregation or a join against one row
    per key or per bit, so a bit or key with a third of all changes is never
    gathered into a single group of rows.
    """
    valid = classify_changes(changes, key).where(F.col("reason").isNull())
    order = F.struct(F.col("changed_at"), F.col("change_id"))
    wipes = valid.where(F.col("op") == CLEAR_ALL).groupBy(key).agg(F.max(order).alias("wiped_at"))
    bit_changes = (valid.where(F.col("op").isin(*BIT_OPS)).join(wipes, key, "left")
                   .where(F.col("wiped_at").isNull() | (order > F.col("wiped_at")))
                   .select(key, "pos", "op", order.alias("at")))
    bit = [key, "pos"]
    last_fixed = bit_changes.where(F.col("op") != "flip").groupBy(*bit).agg(
        F.max(F.struct(F.col("at"), F.col("op"))).alias("fixed"))
    flips = bit_changes.where(F.col("op") == "flip").join(last_fixed, bit, "left").where(
        F.col("fixed").isNull() | (F.col("at") > F.col("fixed")["at"]))
    parity = flips.groupBy(*bit).agg((F.count(F.lit(1)) % 2).alias("flip_parity"))
    touched = last_fixed.join(parity, bit, "full").select(
        *bit, F.col("fixed")["op"].alias("fixed_op"), F.coalesce("flip_parity", F.lit(0)).alias("flip_parity"))
    touched_words = touched.select(
        key, F.shiftright(F.col("pos"), 6).alias("word_idx"), single_bit(F.col("pos").bitwiseAND(63)).alias("bit"),
        "fixed_op", "flip_parity")
    zero = F.lit(0).cast("long")
    per_word = touched_words.groupBy(key, "word_idx").agg(
        F.bit_or(F.when(F.col("fixed_op").isNotNull(), F.col("bit")).otherwise(zero)).alias("fixed_mask"),
        F.bit_or(F.when(F.col("fixed_op") == "set", F.col("bit")).otherwise(zero)).alias("fixed_set"),
        F.bit_or(F.when(F.col("flip_parity") == 1, F.col("bit")).otherwise(zero)).alias("flip_mask"))
    base = bitmaps.select(key, *WORD_COLS).join(wipes.select(key, F.lit(True).alias("wiped")), key, "left") \
        .where(F.col("wiped").isNull()).drop("wiped")
    merged = base.join(per_word, [key, "word_idx"], "full")
    stored = F.coalesce(F.col("word"), zero)
    fixed_mask = F.coalesce(F.col("fixed_mask"), zero)
    start = stored.bitwiseAND(F.bitwise_not(fixed_mask)).bitwiseOR(F.coalesce(F.col("fixed_set"), zero))
    new_word = start.bitwiseXOR(F.coalesce(F.col("flip_mask"), zero))
    return merged.select(key, "word_idx", new_word.alias("word")).where(F.col("word") != 0)


def daily_growth(bitmaps: DataFrame, changes: DataFrame, key: str = "segment") -> DataFrame:
    """Members that each key held, gained and lost on every UTC day with an applicable change.

    Returns ``key, day, n_members`` (at the day's end), ``n_joined`` and ``n_left``
    (against its start). Order and ignored rows are those of ``apply_changes``.

    A day's changes of one bit are a function of the bit's value at its start: a
    constant if the last ``set``, ``clear`` or ``clear_all`` decides, inverted by the
    parity of the flips after it. These functions compose, so each bit's values
    follow from one pass over its days. A ``clear_all`` cuts a key's days into
    epochs, and bits begin every later epoch clear: bits that nobody changes on such
    a day need no row of their own, as the key's earlier size accounts for them.
    """
    valid = classify_changes(changes, key).where(F.col("reason").isNull())
    valid = valid.select(key, "pos", "op", F.struct("changed_at", "change_id").alias("at"),
                         F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int")).alias("day"))
    by_day = Window.partitionBy(key).orderBy("day")
    wiped = F.max(F.when(F.col("op") == CLEAR_ALL, F.col("at")))
    days = valid.groupBy(key, "day").agg(wiped.alias("wiped_at"))
    days = days.withColumn("wipe", F.col("wiped_at").isNotNull().cast("int")).withColumn("epoch", F.sum("wipe").over(by_day))

    after = valid.where(F.col("op") != CLEAR_ALL).join(broadcast_if_small(days), [key, "day"]).where("wiped_at IS NULL OR at > wiped_at")
    bit = [key, "pos", "day"]
    decided = after.where("op != 'flip'").groupBy(*bit).agg(F.max(F.struct("at", "op")).alias("decided"))
    flips = after.where("op = 'flip'").join(decided, bit, "left").where("decided IS NULL OR at > decided.at").groupBy(*bit).agg((F.count("*") % 2).alias("flips"))
    touched = decided.join(flips, bit, "full").select(*bit, (F.col("decided.op") == "set").cast("int").alias("value"), F.coalesce("flips", F.lit(0)).alias("flips"))
    touched = touched.join(broadcast_if_small(days.drop("wiped_at")), [key, "day"]).withColumn("word_idx", F.shiftright("pos", 6))
    stored_bit = F.coalesce(F.bit_get("word", F.col("pos").bitwiseAND(63).cast("int")).cast("int"), F.lit(0))
    touched = touched.join(bitmaps.select(key, *WORD_COLS), [key, "word_idx"], "left").withColumn("stored", stored_bit)

    history = Window.partitionBy(key, "pos").orderBy("day")
    in_epoch = Window.partitionBy(key, "pos", "epoch").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_value = lambda epoch: F.when(epoch == 0, F.col("stored")).otherwise(0)
    touched = touched.repartition(key, "pos").withColumn("turns", F.sum("flips").over(in_epoch))
    fixed = F.last(F.when(F.col("value").isNotNull(), F.struct(((F.col("value") + F.col("flips")) % 2).alias("value"), "turns")), ignorenulls=True).over(in_epoch)
    touched = touched.withColumn("fixed", fixed).withColumn("end", F.when(
        F.col("fixed").isNull(), first_value(F.col("epoch")) + F.col("turns")).otherwise(F.col("fixed.value") + F.col("turns") - F.col("fixed.turns")) % 2)
    before = F.col("epoch") - F.col("wipe")
    begin = F.when(F.lag("epoch").over(history) == before, F.lag("end").over(history)).otherwise(first_value(before))
    moved = touched.withColumn("begin", begin).groupBy(key, "day").agg(
        *(F.count_if((F.col("begin") == a) & (F.col("end") == b)).alias(name) for name, a, b in (("joined", 0, 1), ("left", 1, 0), ("stayed", 1, 1))))

    zero = F.lit(0).cast("long")
    days = days.join(moved, [key, "day"], "left").na.fill(0, ["joined", "left", "stayed"])
    days = days.join(stats(bitmaps, key).select(key, F.col("cardinality").alias("size")), key, "left").withColumn("size", F.coalesce("size", zero))
    change = F.when(F.col("wipe") == 1, F.col("joined") + F.col("stayed")).otherwise(F.col("joined") - F.col("left"))
    epoch_days = Window.partitionBy(key, "epoch").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("n_members", F.when(F.col("epoch") == 0, F.col("size")).otherwise(zero) + F.sum(change).over(epoch_days))
    n_before = F.coalesce(F.lag("n_members").over(by_day), "size")
    return days.select(key, "day", "n_members", F.col("joined").alias("n_joined"),
                       F.when(F.col("wipe") == 1, n_before - F.col("stayed")).otherwise(F.col("left")).alias("n_left"))


def rejected_changes(changes: DataFrame, key: str = "segment") -> DataFrame:
    """Change rows that are ignored, once per ``change_id``, with the reason."""
    return classify_changes(changes, key).where(F.col("reason").isNotNull())


def seek(bitmaps: DataFrame, key: str, probes: DataFrame, capacity: int, probe_id: str = "probe_id",
         probe_key: str = "segment", probe_pos: str = "pos", block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Nearest set and clear bits at or after, and at or before, each probe.

    Returns ``probe_id, next_set, next_clear, prev_set, prev_clear`` for
    probes with a non-NULL key and a position >= 0; -1 means none. Clear
    positions are those below ``capacity``; ``prev_clear`` of a position at
    or beyond it is the position itself. A key without a bitmap is all clear.

    The probe's own word answers most probes. Otherwise the answer lies in
    the nearest stored word (for set bits) or the nearest word that is not
    all ones (for clear bits): that is the word just past the run of full
    words next to the probe. Both are as-of lookups (``next_point`` /
    ``prev_point``) on distinct probe words; full-word runs are found by
    equi-joins on neighbouring word numbers.
    """
    zero = F.lit(0).cast("long")
    p = probes.where(F.col(probe_key).isNotNull() & F.col(probe_pos).isNotNull() & (F.col(probe_pos) >= 0)) \
        .select(F.col(probe_id).alias("probe_id"), F.col(probe_key).alias("k"), F.col(probe_pos).alias("p"))
    p = p.withColumn("w", F.shiftright(F.col("p"), 6)).withColumn("off", F.col("p").bitwiseAND(63))
    words = bitmaps.select(F.col(key).alias("k"), "word_idx", "word")
    qw = p.select("k", "w").distinct()

    own = qw.join(words.withColumnRenamed("word_idx", "w").withColumnRenamed("word", "own"), ["k", "w"], "left")
    succ = next_point(qw, words, ["k"], "w", "word_idx", ["word"], True, block_bits, "succ")
    pred = prev_point(qw, words, ["k"], "w", "word_idx", ["word"], True, block_bits, "pred")

    full = words.where(F.col("word") == -1).select("k", "word_idx")
    after = full.select("k", (F.col("word_idx") + 1).alias("word_idx"))
    before = full.select("k", (F.col("word_idx") - 1).alias("word_idx"))
    run_ends = full.join(before, ["k", "word_idx"], "left_anti")
    run_starts = full.join(after, ["k", "word_idx"], "left_anti")

    # Nearest word index after / before w that is not full (missing words count as not full).
    nxt = qw.select("k", (F.col("w") + 1).alias("x"))
    nxt_full = nxt.join(full.withColumnRenamed("word_idx", "x").withColumn("x_full", F.lit(True)), ["k", "x"], "left")
    nxt_end = next_point(nxt_full.where(F.col("x_full")).select("k", "x"), run_ends, ["k"], "x", "word_idx", [],
                         False, block_bits, "end")
    nonfull_after = nxt_full.join(nxt_end, ["k", "x"], "left").select(
        "k", (F.col("x") - 1).alias("w"),
        F.when(F.col("x_full").isNull(), F.col("x")).otherwise(F.col("end")["pos"] + 1).alias("v"))
    prv = qw.select("k", (F.col("w") - 1).alias("x"))
    prv_full = prv.join(full.withColumnRenamed("word_idx", "x").withColumn("x_full", F.lit(True)), ["k", "x"], "left")
    prv_start = prev_point(prv_full.where(F.col("x_full")).select("k", "x"), run_starts, ["k"], "x", "word_idx", [],
                           False, block_bits, "start")
    nonfull_before = prv_full.join(prv_start, ["k", "x"], "left").select(
        "k", (F.col("x") + 1).alias("w"),
        F.when(F.col("x_full").isNull(), F.col("x")).otherwise(F.col("start")["pos"] - 1).alias("u"))
    v_word = words.withColumnRenamed("word_idx", "v").withColumnRenamed("word", "v_word")
    u_word = words.withColumnRenamed("word_idx", "u").withColumnRenamed("word", "u_word")
    nonfull_after = nonfull_after.join(v_word, ["k", "v"], "left")
    nonfull_before = nonfull_before.join(u_word, ["k", "u"], "left")

    per_word = own.join(succ, ["k", "w"], "left").join(pred, ["k", "w"], "left") \
        .join(nonfull_after, ["k", "w"], "left").join(nonfull_before, ["k", "w"], "left")
    r = p.join(per_word, ["k", "w"], "left")

    own_w = F.coalesce(F.col("own"), zero)
    base = F.col("w") * 64
    ahead = own_w.bitwiseAND(bits_from(F.col("off")))
    behind = own_w.bitwiseAND(bits_through(F.col("off")))
    next_set = F.when(ahead != 0, base + lowest_bit(ahead)).when(
        F.col("succ").isNotNull(), F.col("succ")["pos"] * 64 + lowest_bit(F.col("succ")["word"])).otherwise(-1)
    prev_set = F.when(behind != 0, base + highest_bit(behind)).when(
        F.col("pred").isNotNull(), F.col("pred")["pos"] * 64 + highest_bit(F.col("pred")["word"])).otherwise(-1)

    clear_ahead = F.bitwise_not(own_w).bitwiseAND(bits_from(F.col("off")))
    clear_behind = F.bitwise_not(own_w).bitwiseAND(bits_through(F.col("off")))
    v_clear = F.bitwise_not(F.coalesce(F.col("v_word"), zero))
    u_clear = F.bitwise_not(F.coalesce(F.col("u_word"), zero))
    next_clear_any = F.when(clear_ahead != 0, base + lowest_bit(clear_ahead)).otherwise(
        F.col("v") * 64 + lowest_bit(v_clear))
    next_clear = F.when((F.col("p") >= capacity) | (next_clear_any >= capacity), -1).otherwise(next_clear_any)
    prev_clear = F.when(F.col("p") >= capacity, F.col("p")).when(clear_behind != 0, base + highest_bit(clear_behind)) \
        .when(F.col("u") < 0, -1).otherwise(F.col("u") * 64 + highest_bit(u_clear))
    return r.select("probe_id", next_set.cast("long").alias("next_set"), next_clear.cast("long").alias("next_clear"),
                    prev_set.cast("long").alias("prev_set"), prev_clear.cast("long").alias("prev_clear"))
