"""Unary inclusion dependency discovery.

Column A is included in column B (written ``A < B``) when every distinct value
of A also occurs in B. The search follows the attribute-set method: for every
value, take the set of columns it occurs in; A < B holds exactly when B is in
every set that contains A.

The plan has three aggregations and no join at cell granularity:

1. Cells ``(scope, value, m0..mK)`` carry a one-hot mask of their column, K
   64-bit words wide. ``groupBy(scope, value).bit_or`` builds each value's
   attribute set; Spark combines map-side first, so a value that fills a
   third of all cells reaches the reducer as one row per map task.
2. ``distinct`` on the masks leaves the few distinct attribute sets (tens of
   sets for millions of values).
3. Every member column of every set is exploded with the set's mask, and
   ``groupBy(scope, member).bit_and`` intersects them.

``scope`` separates independent collections (one folder of files each); for
a single collection it is a constant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.bits import WORD_BITS, set_offsets, single_bit
from tabsift.functions.text import text_form
from tabsift.operators.partitioning import spread_small_input


def mask_names(k: int) -> list[str]:
    return [f"m{w}" for w in range(k)]


def words_needed(n_columns: int) -> int:
    return max(1, -(-n_columns // WORD_BITS))


def one_hot(idx: Column, k: int) -> list[Column]:
    """The K mask words of column number ``idx``."""
    return [F.when(F.shiftright(idx, 6) == w, single_bit(idx.bitwiseAND(63)))
            .otherwise(F.lit(0).cast("long")).alias(m) for w, m in enumerate(mask_names(k))]


def one_hot_literal(idx: int, k: int) -> list[Column]:
    out = []
    for w, m in enumerate(mask_names(k)):
        word = (1 << (idx % WORD_BITS)) if idx // WORD_BITS == w else 0
        if word >= 2 ** 63:
            word -= 2 ** 64
        out.append(F.lit(word).cast("long").alias(m))
    return out


def _plus(offset: int):
    return lambda i: i + offset


def members(k: int) -> Column:
    """Column numbers set in masks m0..mK, ascending."""
    parts = [F.transform(set_offsets(F.col(m)), _plus(w * WORD_BITS))
             for w, m in enumerate(mask_names(k))]
    return parts[0] if k == 1 else F.concat(*parts)


def value_masks(cells: DataFrame, scope: list[str], k: int) -> DataFrame:
    """Aggregate one-hot cells to one attribute-set mask per scope and value."""
    return cells.groupBy(*scope, "value").agg(*[F.bit_or(m).alias(m) for m in mask_names(k)])


def attribute_sets(masks: DataFrame, scope: list[str], k: int, counts: bool = False) -> DataFrame:
    """Distinct attribute sets; with ``counts``, how many values have each."""
    cols = [*scope, *mask_names(k)]
    if counts:
        return masks.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_values"))
    return masks.select(*cols).distinct()


def inclusion_pairs(sets: DataFrame, scope: list[str], k: int) -> DataFrame:
    """``(scope, dep, ref)`` column-number pairs with dep < ref, from distinct sets.

    A column that shares no set with another gets an all-zero intersection
    apart from its own bit and so produces no pair.
    """
    ms = mask_names(k)
    exploded = sets.select(*scope, F.explode(members(k)).alias("dep"), *ms)
    inter = exploded.groupBy(*scope, "dep").agg(*[F.bit_and(m).alias(m) for m in ms])
    refs = inter.select(*scope, "dep", F.explode(members(k)).alias("ref"))
    return refs.where(F.col("ref") != F.col("dep"))


def name_lookup(names: list[str], idx: Column) -> Column:
    """Name of column number ``idx`` from a list known when the plan is built."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), idx + 1)


def column_catalogue(tables: dict[str, DataFrame], qualify: bool = False) -> tuple[list[str], dict]:
    """Column names and the number of each ``(table, column)``.

    Bare names merge same-named columns of different tables into one column;
    ``qualify=True`` names them ``table.column`` instead. Numbers follow the
    code-point order of the names.
    """
    if not tables:
        raise ValueError("no tables to profile")
    owner = {}
    for table, df in tables.items():
        for field in df.schema.fields:
            owner[(table, field.name)] = f"{table}.{field.name}" if qualify else field.name
    names = sorted(set(owner.values()), key=lambda s: s.encode("utf-8"))
    number = {n: i for i, n in enumerate(names)}
    return names, {key: number[name] for key, name in owner.items()}


def table_cells(tables: dict[str, DataFrame], numbers: dict, k: int, nulls: str = "literal") -> DataFrame:
    """One row per cell of every table: its text value and its column's one-hot mask.

    Each table becomes a single projection and generator (no per-column scans);
    a table without rows contributes nothing.
    """
    parts = []
    for table, df in tables.items():
        df = spread_small_input(df)
        structs = [
            F.struct(text_form(F.col(f"`{f.name.replace('`', '``')}`"), f.dataType, nulls).alias("value"),
                     *one_hot_literal(numbers[(table, f.name)], k))
            for f in df.schema.fields
        ]
        part = df.select(F.inline(F.array(*structs)))
        if nulls == "ignore":
            part = part.where(F.col("value").isNotNull())
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def discover_inds(tables: dict[str, DataFrame], nulls: str = "literal", qualify: bool = False) -> DataFrame:
    """All unary inclusion dependencies among the columns of ``tables``.

    Values compare by their text form (see ``text_form``); NULL counts as the
    text ``'null'`` unless ``nulls='ignore'``. Returns one row per pair:
    ``dependent string, referenced string``.
    """
    names, numbers = column_catalogue(tables, qualify)
    k = words_needed(len(names))
    cells = table_cells(tables, numbers, k, nulls)
    sets = attribute_sets(value_masks(cells, [], k), [], k)
    pairs = inclusion_pairs(sets, [], k)
    return pairs.select(name_lookup(names, F.col("dep")).alias("dependent"),
                        name_lookup(names, F.col("ref")).alias("referenced"))


def report_lines(pairs: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """One line per dependent column: ``'dep < ref1, ref2'``, names by code point.

    The referenced names of one column are bounded by the number of columns,
    so collecting them per dependent is safe.
    """
    scope = scope or []
    grouped = pairs.groupBy(*scope, "dependent").agg(
        F.array_sort(F.collect_set("referenced")).alias("refs"))
    return grouped.select(*scope, "dependent",
                          F.concat(F.col("dependent"), F.lit(" < "), F.array_join("refs", ", ")).alias("line"))
