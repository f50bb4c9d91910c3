"""Spreading small inputs over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a table of fewer files than the cluster has cores.

    A small unsplittable file is one scan task, while each of its rows fans
    out into many cells, lines or fields downstream; a round-robin
    repartition of the rows (far fewer than what they fan out into) lets all
    cores do that work. A table of enough files, as at scale, is left as it is,
    so no shuffle is added there. Only file names are looked at, so nothing runs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if len(df.inputFiles()) < cores else df
