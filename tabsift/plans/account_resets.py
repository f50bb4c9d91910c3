"""Accounts that need a new password, from credential dumps and lists of leaked digests.

An account is listed if a password of it can be recovered, was leaked, or is
also used by another account. The list tells why and holds no password and no
digest, so it can go to those who reset accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.text import normalized_digest
from tabsift.operators import recovery as R
from tabsift.operators.joins import broadcast_if_small
from tabsift.plans.credentials import dump_lines, recover_records
from tabsift.session import stored
from tabsift.sources import dumps
from tabsift.sources.tables import read_table


def _surplus(sets: DataFrame) -> DataFrame:
    """Per digest set: how often the sum of its digests' holders counts an account more than once.

    Only accounts that share two digests or more are counted repeatedly, so sets
    meet on pairs of digests and never on one popular digest.
    """
    pairs = sets.select("digests", "n", F.explode("digests").alias("a"), F.col("digests").alias("others"))
    pairs = pairs.select("digests", "n", "a", F.explode("others").alias("b")).where("a < b")
    other = pairs.select(F.col("digests").alias("other"), F.col("n").alias("accounts"), "a", "b")
    # of m shared digests, m - 1 are the greater one of a shared pair
    shared = pairs.join(other, ["a", "b"]).groupBy("digests", "other", "accounts").agg(F.count_distinct("b").alias("again"))
    return shared.groupBy("digests").agg(F.sum(F.col("again") * F.col("accounts")).alias("surplus"))


def find_accounts_to_reset(lines: DataFrame, leaked: DataFrame, max_candidates: float = R.MAX_CANDIDATES) -> DataFrame:
    """``dump, id, plaintext_known, n_lists, n_others`` of every account with a reason for a reset.

    ``lines`` are dump lines and ``leaked`` has ``digest, list_name``. An account
    (dump and id) whose lines differ has the digests of all of them. Digests are
    compared without white space around them and in lower case; those that aren't
    64 hex digits are ignored. ``n_lists`` counts the lists that hold one of the
    account's digests, ``n_others`` the other accounts that have one.
    """
    held = dumps.parse_records(lines).where("id IS NOT NULL").select("dump", "id", normalized_digest(F.col("digest")).alias("digest"))
    held = stored(held.where("digest IS NOT NULL").distinct(), "held-digests")
    listed = leaked.select(normalized_digest(F.col("digest")).alias("digest"), "list_name").where("digest IS NOT NULL").distinct()
    listed = stored(listed.join(held.select("digest").distinct(), "digest", "left_semi"), "listed-digests")
    known = recover_records(lines, max_candidates).where("status = 'solved'").select("digest", F.lit(True).alias("known")).distinct()

    reasons = held.groupBy("digest").agg(F.count("*").alias("holders")).join(known, "digest", "left")
    reasons = reasons.join(listed.select("digest", F.lit(True).alias("leaked")).distinct(), "digest", "left")
    reasons = stored(reasons.where("holders > 1 OR known OR leaked"), "reset-reasons")

    # accounts with the same digests share their figures, which are worked out once for each such set
    accounts = held.join(broadcast_if_small(reasons.select("digest")), "digest").groupBy("dump", "id").agg(F.sort_array(F.collect_set("digest")).alias("digests"))
    accounts = stored(accounts, "accounts-at-risk")
    sets = accounts.groupBy("digests").agg(F.count("*").alias("n"))
    each = sets.select("digests", F.explode("digests").alias("digest"))
    figures = each.join(reasons, "digest").groupBy("digests").agg(F.sum("holders").alias("holders"), F.max("known").alias("known"))
    lists = each.join(listed, "digest").groupBy("digests").agg(F.count_distinct("list_name").alias("n_lists"))
    figures = figures.join(lists, "digests", "left").join(_surplus(sets.where(F.size("digests") > 1)), "digests", "left").select(
        "digests", F.coalesce("known", F.lit(False)).alias("plaintext_known"), F.coalesce("n_lists", F.lit(0)).alias("n_lists"),
        (F.col("holders") - F.coalesce("surplus", F.lit(0)) - 1).alias("n_others"))
    return accounts.join(broadcast_if_small(figures), "digests").select("dump", "id", "plaintext_known", "n_lists", "n_others")


def accounts_to_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reset list of all dumps, stored as a table."""
    return stored(find_accounts_to_reset(dump_lines(spark, data_dir), read_table(spark, data_dir, "breached_digests")), "accounts-to-reset")
