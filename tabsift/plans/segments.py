"""Audience segments as bitmap indexes, and bitmap indexes of order and event tables.

A segment is a set of member row ids. Its bitmap is stored as
``(segment, word_idx, word)`` rows of 64-bit words (see
``tabsift.operators.bitmaps``), which makes membership tests, set algebra and
overlap reports joins and aggregations over words instead of over members.
Segments compare exactly as stored: ``active_all`` and ``Active_All`` are
different segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators import bitmaps as B
from tabsift.operators.stores import read_latest, write_version
from tabsift.session import stored
from tabsift.sources.tables import read_table

#: Seek capacity: positions below 2**39 can be clear bits.
SEEK_CAPACITY = 2 ** 39

#: The large segments compared pairwise, and the pair combined word by word.
LARGE_SEGMENTS = ("active_all", "newsletter_optin", "trial_users", "churn_risk", "vip", "Active_All")
COMBINE_A, COMBINE_B = "active_all", "newsletter_optin"
COMBINE_OPS = ("and", "or", "xor", "and_not")


def segment_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitmap of every segment from its member rows."""
    return B.build_bitmaps(read_table(spark, data_dir, "segment_members"), "segment", "member_pos")


def write_bitmaps(bitmaps: DataFrame, table: str) -> str:
    """Store a bitmap table as its newest version; earlier versions stay but are no longer read."""
    return write_version(bitmaps, table)


def read_bitmaps(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a stored bitmap table."""
    return read_latest(spark, table)


def probe_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = read_table(spark, data_dir, "membership_probes")
    return B.membership(segment_bitmaps(spark, data_dir), "segment", probes)


def combine_segment_pairs(spark: SparkSession, data_dir: str, a: str = COMBINE_A, b: str = COMBINE_B) -> DataFrame:
    """``and``, ``or``, ``xor`` and ``and_not`` of two segments, one row per non-zero word."""
    words = segment_bitmaps(spark, data_dir).where(F.col("segment").isin(a, b)).groupBy("word_idx").agg(
        *(F.coalesce(F.bit_or(F.when(F.col("segment") == s, F.col("word"))), F.lit(0).cast("long")).alias(side)
          for s, side in ((a, "a"), (b, "b"))))
    left, right = F.col("a"), F.col("b")
    combined = (left.bitwiseAND(right), left.bitwiseOR(right), left.bitwiseXOR(right), left.bitwiseAND(F.bitwise_not(right)))
    rows = F.array(*(F.struct(F.lit(op).alias("op"), "word_idx", word.alias("word")) for op, word in zip(COMBINE_OPS, combined, strict=True)))
    return words.select(F.inline(rows)).where("word != 0")


def compare_segments(spark: SparkSession, data_dir: str, segments=LARGE_SEGMENTS) -> DataFrame:
    """Overlap and equality of every pair ``a < b`` of the listed segments."""
    names = sorted(set(segments), key=lambda s: s.encode("utf-8"))
    pairs = spark.createDataFrame([(x, y) for i, x in enumerate(names) for y in names[i + 1:]], "a string, b string")
    bm = segment_bitmaps(spark, data_dir).where(F.col("segment").isin(*names))
    return B.compare_pairs(bm, "segment", pairs)


def segment_bitmap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.stats(segment_bitmaps(spark, data_dir), "segment")


def seek_nearest_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = read_table(spark, data_dir, "membership_probes")
    return B.seek(stored(segment_bitmaps(spark, data_dir), "segment-bitmaps"), "segment", probes, SEEK_CAPACITY)


def segment_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.overlap_counts(segment_bitmaps(spark, data_dir), "segment")


def range_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitmaps from the declared half-open ranges."""
    return B.ranges_to_bitmaps(read_table(spark, data_dir, "segment_ranges"), "segment", "lo", "hi")


def segment_bitmaps_with_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.union_bitmaps("segment", segment_bitmaps(spark, data_dir), range_bitmaps(spark, data_dir))


def changed_segment_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment bitmaps after the whole change log."""
    changes = read_table(spark, data_dir, "segment_changes")
    return B.apply_changes(segment_bitmaps(spark, data_dir), changes, "segment")


def segment_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members that each segment held, gained and lost day by day while the change log was applied."""
    members = stored(segment_bitmaps(spark, data_dir), "segment-bitmaps")
    return B.daily_growth(members, read_table(spark, data_dir, "segment_changes"), "segment")


def rejected_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.rejected_changes(read_table(spark, data_dir, "segment_changes"), "segment")


def upsert_bitmaps(spark: SparkSession, table: str, changes: DataFrame, rejects_table: str | None = None) -> DataFrame:
    """Merge a change log into a stored bitmap table as its next version.

    The current version is read, the changes applied per segment and word,
    and the result written as a new version of the same table, so words that
    become zero simply are not in it. Ignored change rows go to a new version
    of ``rejects_table``.
    """
    merged = B.apply_changes(read_bitmaps(spark, table), changes, "segment")
    write_bitmaps(merged, table)
    if rejects_table:
        write_version(B.rejected_changes(changes, "segment"), rejects_table)
    return read_bitmaps(spark, table)


def list_set_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.positions(changed_segment_bitmaps(spark, data_dir), "segment")


def probe_membership_current(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = read_table(spark, data_dir, "membership_probes")
    return B.membership(changed_segment_bitmaps(spark, data_dir), "segment", probes)


def orders_status_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys indexed by order status."""
    orders = read_table(spark, data_dir, "orders")
    return B.build_bitmaps(orders, "o_orderstatus", "o_orderkey", key_alias="status")


def event_type_user_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per event type as bitmaps, with the type's distinct user count on each row."""
    events = read_table(spark, data_dir, "events")
    bm = B.build_bitmaps(events, "event_type", "user_id")
    users = B.stats(bm, "event_type").select("event_type", F.col("cardinality").alias("n_users"))
    return bm.join(users, "event_type").select("event_type", "word_idx", "word", "n_users")


# Reference SQL (DuckDB) ---------------------------------------------------
# DuckDB cannot shift into bit 63 of a BIGINT, so words are summed as HUGEINT
# from distinct positions and wrapped to a signed 64-bit value.

def _words_sql(positions_sql: str, key: str) -> str:
    return (
        f"SELECT {key}, word_idx, CAST(CASE WHEN s >= (1::HUGEINT << 63) THEN s - (1::HUGEINT << 64) ELSE s END"
        f" AS BIGINT) AS word FROM (SELECT {key}, pos // 64 AS word_idx, sum(1::HUGEINT << CAST(pos % 64 AS INTEGER))"
        f" AS s FROM (SELECT DISTINCT {key}, pos FROM ({positions_sql})) GROUP BY 1, 2)"
    )


_MEMBER_POSITIONS = ("SELECT segment, member_pos AS pos FROM segment_members "
                     "WHERE segment IS NOT NULL AND member_pos >= 0")
_RANGE_POSITIONS = ("SELECT segment, unnest(range(lo, hi)) AS pos FROM segment_ranges "
                    "WHERE segment IS NOT NULL AND hi IS NOT NULL AND lo >= 0 AND hi > lo")

#: Stored words of every segment bitmap.
SEGMENT_BITMAPS_SQL = _words_sql(_MEMBER_POSITIONS, "segment")

#: Membership of every probe.
PROBE_MEMBERSHIP_SQL = (
    "SELECT p.probe_id, CASE WHEN p.segment IS NULL OR p.pos IS NULL THEN NULL "
    "WHEN m.pos IS NULL THEN false ELSE true END AS member FROM membership_probes p "
    "LEFT JOIN (SELECT DISTINCT segment, pos FROM (" + _MEMBER_POSITIONS + ")) m "
    "ON m.segment = p.segment AND m.pos = p.pos"
)

_A_POS = "SELECT DISTINCT pos FROM (" + _MEMBER_POSITIONS + ") WHERE segment = 'active_all'"
_B_POS = "SELECT DISTINCT pos FROM (" + _MEMBER_POSITIONS + ") WHERE segment = 'newsletter_optin'"

#: Word-wise and, or, xor and and-not of active_all with newsletter_optin.
COMBINE_SEGMENT_PAIRS_SQL = " UNION ALL ".join(
    "SELECT '" + op + "' AS op, word_idx, word FROM (" + _words_sql(
        "SELECT 'x' AS k, pos FROM (" + body + ")", "k") + ")"
    for op, body in (
        ("and", f"({_A_POS}) INTERSECT ({_B_POS})"),
        ("or", f"({_A_POS}) UNION ({_B_POS})"),
        ("xor", f"(({_A_POS}) EXCEPT ({_B_POS})) UNION (({_B_POS}) EXCEPT ({_A_POS}))"),
        ("and_not", f"({_A_POS}) EXCEPT ({_B_POS})"),
    )
)

#: Overlap and equality of the large segments, pairwise.
COMPARE_SEGMENTS_SQL = (
    "WITH names(s) AS (VALUES ('active_all'), ('newsletter_optin'), ('trial_users'), ('churn_risk'), ('vip'), "
    "('Active_All')), pos AS (SELECT DISTINCT segment, pos FROM (" + _MEMBER_POSITIONS + ")), "
    "pairs AS (SELECT x.s AS a, y.s AS b FROM names x, names y WHERE x.s < y.s), "
    "counts AS (SELECT pr.a, pr.b, "
    "(SELECT count(*) FROM pos p WHERE p.segment = pr.a) AS na, "
    "(SELECT count(*) FROM pos p WHERE p.segment = pr.b) AS nb, "
    "(SELECT count(*) FROM pos p JOIN pos q ON p.pos = q.pos WHERE p.segment = pr.a AND q.segment = pr.b) AS nab "
    "FROM pairs pr) "
    "SELECT a, b, nab > 0 AS intersects, (na = nab AND nb = nab) AS equal FROM counts"
)

#: Cardinality, logical length and stored words of every segment.
SEGMENT_BITMAP_STATS_SQL = (
    "SELECT segment, count(*) AS cardinality, max(pos) + 1 AS logical_length, count(DISTINCT pos // 64) AS stored_words"
    " FROM (SELECT DISTINCT segment, pos FROM (" + _MEMBER_POSITIONS + ")) GROUP BY segment"
)

#: Shared and united positions of every pair of segments that share one.
SEGMENT_OVERLAP_COUNTS_SQL = (
    "WITH pos AS (SELECT DISTINCT segment, pos FROM (" + _MEMBER_POSITIONS + ")), "
    "card AS (SELECT segment, count(*) AS n FROM pos GROUP BY segment), "
    "common AS (SELECT p.segment AS a, q.segment AS b, count(*) AS n_common FROM pos p JOIN pos q "
    "ON p.pos = q.pos AND p.segment < q.segment GROUP BY 1, 2) "
    "SELECT c.a, c.b, c.n_common, ca.n + cb.n - c.n_common AS n_union FROM common c "
    "JOIN card ca ON ca.segment = c.a JOIN card cb ON cb.segment = c.b"
)

#: Bitmaps from declared ranges.
RANGE_BITMAPS_SQL = _words_sql(_RANGE_POSITIONS, "segment")

#: Union of member and range bitmaps.
SEGMENT_BITMAPS_WITH_RANGES_SQL = _words_sql(_MEMBER_POSITIONS + " UNION ALL " + _RANGE_POSITIONS, "segment")

#: Order keys by order status.
ORDERS_STATUS_BITMAPS_SQL = _words_sql(
    "SELECT o_orderstatus AS status, o_orderkey AS pos FROM orders WHERE o_orderstatus IS NOT NULL AND o_orderkey >= 0",
    "status")

_EVENT_USERS = ("SELECT event_type, user_id AS pos FROM events WHERE event_type IS NOT NULL AND user_id >= 0")

#: Users by event type, with each type's distinct user count.
EVENT_TYPE_USER_BITMAPS_SQL = (
    "SELECT w.event_type, w.word_idx, w.word, n.n_users FROM (" + _words_sql(_EVENT_USERS, "event_type") + ") w "
    "JOIN (SELECT event_type, count(DISTINCT pos) AS n_users FROM (" + _EVENT_USERS + ") GROUP BY 1) n "
    "USING (event_type)"
)
