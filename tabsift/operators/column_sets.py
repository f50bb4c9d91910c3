"""Which columns of a collection of files hold which values, with columns told apart by file and place.

Works on the cells of many collections (folders) at once. Columns get a number
inside their folder, and each value the set of columns that hold it, as bit masks
(see ``tabsift.operators.inclusion``). From the distinct sets and how many values
have each, inclusions and overlaps of columns follow without joining cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.bits import WORD_BITS
from tabsift.operators.inclusion import attribute_sets, inclusion_pairs, members, one_hot, value_masks
from tabsift.operators.joins import broadcast_if_small

COLUMN = ["file_id", "column_idx"]


class FileColumns:
    """Numbered columns of ``folder, file_id, column_idx, value`` cells; NULL values are skipped.

    ``columns``: one row per column with a value, with its number ``idx`` in the
    folder and the folder's mask width ``k``. Folders are handled by width class, so
    that one very wide folder does not widen the others' cells.
    """

    def __init__(self, cells: DataFrame):
        cells = cells.where("value IS NOT NULL")
        place = Window.partitionBy("folder")
        columns = cells.groupBy("folder", *COLUMN).agg(F.count(F.lit(1)).alias("n_filled"))
        columns = columns.withColumn("idx", (F.row_number().over(place.orderBy(*COLUMN)) - 1).cast("int"))
        self.columns = columns.withColumn("k", F.ceil((F.max("idx").over(place) + 1) / WORD_BITS).cast("int"))
        self.classes = sorted(r.k for r in self.columns.select("k").distinct().collect()) or [1]
        numbered = cells.join(broadcast_if_small(self.columns.drop("n_filled")), ["folder", *COLUMN])
        self._sets = {k: attribute_sets(value_masks(numbered.where(F.col("k") == k).select("folder", "value", *one_hot(F.col("idx"), k)), ["folder"], k),
                                        ["folder"], k, counts=True) for k in self.classes}

    def _per_class(self, build) -> DataFrame:
        return reduce(DataFrame.unionByName, [build(k) for k in self.classes])

    def _named(self, pairs: DataFrame) -> DataFrame:
        """Replace the column numbers ``dep`` and ``ref`` by ``dep_file, dep_idx, ref_file, ref_idx``."""
        for side in ("dep", "ref"):
            pairs = pairs.join(self.columns.select("folder", F.col("idx").alias(side), F.col("file_id").alias(f"{side}_file"),
                                                   F.col("column_idx").alias(f"{side}_idx")), ["folder", side])
        return pairs.drop("dep", "ref")

    def inclusions(self) -> DataFrame:
        """Pairs of columns of different files where every value of the first occurs in the second."""
        pairs = self._per_class(lambda k: inclusion_pairs(self._sets[k].drop("n_values"), ["folder"], k))
        return self._named(pairs).where("dep_file != ref_file")

    def overlaps(self) -> DataFrame:
        """Pairs of columns that share a value: ``n_common`` distinct ones, of ``n_dep`` and ``n_ref``.

        The pairs of a set are made once for all values that have it.
        """
        sets = self._per_class(lambda k: self._sets[k].select("folder", "n_values", members(k).alias("columns")))
        pairs = sets.withColumn("dep", F.explode("columns")).withColumn("ref", F.explode("columns"))
        pairs = pairs.groupBy("folder", "dep", "ref").agg(F.sum("n_values").alias("n_common"))
        size = lambda side: pairs.where("dep = ref").select("folder", F.col("dep").alias(side), F.col("n_common").alias(f"n_{side}"))
        return self._named(pairs.where("dep != ref").join(size("dep"), ["folder", "dep"]).join(size("ref"), ["folder", "ref"]))
