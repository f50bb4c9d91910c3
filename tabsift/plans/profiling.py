"""Cross-table profiling of the order-processing tables.

Inclusion dependencies are the raw material of foreign-key discovery: if every
``l_orderkey`` occurs among the ``o_orderkey`` values, ``lineitem`` may refer
to ``orders``. An inclusion need not be a key relation (``l_tax < l_discount``
holds by coincidence of small decimals), which is why these jobs report
candidates and leave the decision to the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators.inclusion import discover_inds, report_lines
from tabsift.plans.sql import load_sql
from tabsift.sources.tables import ORDER_TABLES, read_tables


def order_table_inds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``dependent < referenced`` pairs among the 37 columns of the seven tables.

    Every column takes part under its bare name and compares by its text form,
    NULL as ``'null'``.
    """
    return discover_inds(read_tables(spark, data_dir, ORDER_TABLES))


def order_table_ind_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same dependencies as one report line per dependent column."""
    return report_lines(order_table_inds(spark, data_dir))


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Store the pairs as a Parquet table at a new path."""
    pairs.write.mode("errorifexists").parquet(path)


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as text, one line per dependent, sorted by dependent.

    The sort is a range-partitioned global sort, so the lines come out in
    order across the part files.
    """
    lines.orderBy("dependent").select("line").write.mode("errorifexists").text(path)


#: DuckDB SQL stating the pairs of ``order_table_inds`` over views named as the tables.
ORDER_TABLE_INDS_SQL = load_sql("order_table_inds")

#: DuckDB SQL stating the lines of ``order_table_ind_lines``.
ORDER_TABLE_IND_LINES_SQL = (
    "SELECT dependent, dependent || ' < ' || string_agg(referenced, ', ' ORDER BY referenced) AS line "
    "FROM (" + ORDER_TABLE_INDS_SQL + ") GROUP BY dependent"
)
