"""Recovering low-entropy secrets from unsalted SHA-256 digests, with hints.

A credential record holds the digest of a password drawn from a small
alphabet, and hint digests: each hint is the digest of some ordering of the
alphabet with one letter left out, a letter the password does not use. The
audit answers whether such records can be reversed, and how:

1. *Hint stage.* For every distinct alphabet, generate the digests of all
   ``n!`` leave-one-out orderings once (``candidates.hint_lookup``) and
   equi-join them with the distinct hint digests. A resolved hint excludes
   its left-out letter.
2. *Password stage.* What remains is the residual alphabet. For every
   distinct ``(residual, length)`` generate all strings once
   (``candidates.strings_of_length``) and equi-join their digests with the
   records' digests.

Generation is shared by every record with the same alphabet or residual, so
the work grows with the number of distinct search spaces, not of records.
The generated side is never broadcast; the distinct hint and password
digests are broadcast after a size check (``joins.broadcast_if_small``) and
joined by shuffle beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.text import sha256_hex
from tabsift.operators.candidates import factorial, hint_lookup, power, strings_of_length
from tabsift.operators.joins import broadcast_if_small
from tabsift.session import checkpoint_root
from tabsift.sources.dumps import distinct_letters

#: Largest search (n! orderings or r**k strings) attempted per search space.
MAX_CANDIDATES = 50_000_000

RESULT_COLS = ["dump", "id", "name", "digest", "plaintext", "status"]


def records(parsed: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record from parsed lines with an id.

    Identical repeated lines are one record; lines with the same key that
    differ make the record a ``conflict`` (its values are those of its first
    line). Adds ``alpha`` (distinct letters in first-seen order),
    ``n_hints`` and ``pre_status`` (``conflict``, ``invalid`` or NULL).
    """
    key = key or ["dump", "id"]
    body = F.struct("name", "alphabet", "length", "digest", "hints")
    with_id = parsed.where(F.col("id").isNotNull())
    grouped = with_id.groupBy(*key).agg(F.count_distinct(body).alias("_variants"),
                                        F.min_by(body, F.col("line_no")).alias("_first"))
    rec = grouped.select(*key, *[F.col("_first")[c].alias(c) for c in ("name", "alphabet", "length", "digest", "hints")],
                         "_variants")
    invalid = F.col("alphabet").isNull() | F.col("digest").isNull() | F.col("length").isNull() | (F.col("length") < 1)
    pre = F.when(F.col("_variants") > 1, F.lit("conflict")).when(invalid, F.lit("invalid"))
    return rec.select(*key, "name", "alphabet", "length", "digest", "hints",
                      distinct_letters(F.col("alphabet")).alias("alpha"),
                      F.size("hints").alias("n_hints"), pre.alias("pre_status"))


def resolve_hints(recs: DataFrame, max_candidates: float | None = None, key: list[str] | None = None,
                  lookup: DataFrame | None = None) -> DataFrame:
    """Per record: letters its hints exclude and the residual alphabet.

    Takes records with a NULL ``pre_status``; others pass through with NULL
    results, and so do records whose hints would need a search over more than
    ``max_candidates`` orderings, if that is given. Without hints the whole
    alphabet is residual, whatever its size. Adds ``excluded``, ``residual``, ``n_resolved`` and
    ``complete``. ``lookup`` may supply stored hint digests
    (``alphabet, omitted, digest``); otherwise they are generated for the
    alphabets that have hints.
    """
    key = key or ["dump", "id"]
    max_candidates = float("inf") if max_candidates is None else max_candidates
    affordable = (F.col("n_hints") == 0) | (factorial(F.length("alpha")) <= F.lit(float(max_candidates)))
    active = recs.where(F.col("pre_status").isNull() & affordable)
    hints = active.select(*key, "alpha", F.posexplode("hints").alias("hint_pos", "hint"))
    wanted = hints.select("alpha", "hint").distinct()
    if lookup is None:
        alphabets = active.where(F.col("n_hints") > 0).select(F.col("alpha").alias("alphabet")).distinct()
        lookup = hint_lookup(alphabets, max_candidates)
    matched = (lookup.select(F.col("alphabet").alias("alpha"), F.col("digest").alias("hint"), "omitted")
               .join(broadcast_if_small(wanted), ["alpha", "hint"], "left_semi")
               .groupBy("alpha", "hint").agg(F.min("omitted").alias("omitted")))
    per_hint = hints.join(matched, ["alpha", "hint"], "left")
    per_rec = per_hint.groupBy(*key).agg(F.collect_set("omitted").alias("_excl"),
                                         F.count("omitted").cast("int").alias("n_resolved"))
    letters = F.split(F.col("alpha"), "")
    excl = F.coalesce(F.col("_excl"), F.array().cast("array<string>"))
    resolved = active.join(per_rec, key, "left").select(
        *key,
        F.array_join(F.array_intersect(letters, excl), "").alias("excluded"),
        F.array_join(F.array_except(letters, excl), "").alias("residual"),
        F.coalesce("n_resolved", F.lit(0)).alias("n_resolved"))
    out = recs.join(resolved, key, "left")
    return out.withColumn("complete", F.col("n_resolved") == F.col("n_hints"))


def password_lookup(tasks: DataFrame, max_candidates: float = MAX_CANDIDATES) -> DataFrame:
    """Digests of all strings for each distinct ``(residual, length)`` within budget."""
    spaces = tasks.select("residual", "length").distinct().where(
        power(F.length("residual"), F.col("length")) <= float(max_candidates))
    strings = strings_of_length(spaces, "residual", "length")
    return strings.select("residual", "length", "rank", "candidate", sha256_hex(F.col("candidate")).alias("digest"))


def recover(parsed: DataFrame, max_candidates: float = MAX_CANDIDATES, key: list[str] | None = None,
            lookup: DataFrame | None = None) -> DataFrame:
    """Hint stage, password stage and status for every record.

    Returns ``key + name, digest, plaintext, status`` plus the hint-stage
    columns. ``status`` is the first that applies: ``conflict``,
    ``invalid``, ``over_budget`` (``n!`` or ``r**length`` above the budget),
    ``hints_unresolved``, ``no_match``, ``solved``.
    """
    key = key or ["dump", "id"]
    checkpoint_root(parsed.sparkSession)
    # One row per record: materialized so that the password stage and the
    # final join do not each regenerate the hint candidates.
    recs = resolve_hints(records(parsed, key), max_candidates, key, lookup).checkpoint(eager=True)
    over = (factorial(F.length("alpha")) > float(max_candidates)) | (
        power(F.length("residual"), F.col("length")) > float(max_candidates))
    searchable = recs.where(F.col("pre_status").isNull() & ~over & F.col("complete"))
    targets = searchable.select("residual", "length", "digest").distinct()
    found = (password_lookup(searchable, max_candidates)
             .join(broadcast_if_small(targets), ["residual", "length", "digest"], "left_semi")
             .groupBy("residual", "length", "digest").agg(F.min_by("candidate", "rank").alias("_plain")))
    joined = recs.join(found, ["residual", "length", "digest"], "left")
    status = (F.when(F.col("pre_status").isNotNull(), F.col("pre_status"))
              .when(over, F.lit("over_budget"))
              .when(~F.col("complete"), F.lit("hints_unresolved"))
              .when(F.col("_plain").isNull(), F.lit("no_match"))
              .otherwise(F.lit("solved")))
    return joined.withColumn("status", status).withColumn(
        "plaintext", F.when(F.col("status") == "solved", F.col("_plain"))).drop("_plain")
