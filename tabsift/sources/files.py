"""Delimited files of many folders on a file system, read as one file table."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_files(spark: SparkSession, root: str) -> DataFrame:
    """The non-empty ``*.csv`` files (case-sensitive) of all folders below ``root``.

    Columns: ``file_id`` (the path), ``folder`` (below ``root``), ``file_name`` and
    ``content``. One scan reads all files, whatever their number and headers. Spark's
    scans leave out names that begin with ``_`` or ``.``: those files are listed by
    themselves, and tasks read them through ``pyarrow.fs``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = system.makeQualified(path).toString().rstrip("/")
    seen = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(root)
    files = seen.where("length > 0").select("path", F.col("content").cast("string").alias("content"))
    if hidden := hidden_csv_files(spark, system, top):
        paths = spark.createDataFrame([(x,) for x in hidden], "path string").repartition(min(len(hidden), spark.sparkContext.defaultParallelism))
        files = files.union(paths.mapInArrow(_read_files, "path string, content string").where("content != ''"))
    inside = F.substr("path", F.lit(len(top) + 2))
    return files.select(F.col("path").alias("file_id"), F.regexp_replace(inside, "/?[^/]*$", "").alias("folder"),
                        F.regexp_extract(inside, "[^/]*$", 0).alias("file_name"), "content")


def hidden_csv_files(spark: SparkSession, system, top: str) -> list[str]:
    """Paths of ``*.csv`` files below ``top`` that have a part which Spark's scans leave out, level by level."""
    find = lambda pattern: system.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(top + pattern)) or []
    found, depth = set(), 1
    while len(find("/*" * depth)):
        for at in range(depth):
            parts = ["*"] * (depth - 1) + ["*.csv"]
            parts[at] = "{_,.}" + parts[at]
            found |= {x.getPath().toString() for x in find("/" + "/".join(parts)) if x.isFile()}
        depth += 1
    return sorted(x for x in found if any(_is_hidden(part) for part in x[len(top) + 1 :].split("/")))


def _is_hidden(name: str) -> bool:
    if name.startswith(("_metadata", "_common_metadata")):
        return False
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def open_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path there."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme or scheme == "file":
        return fs.LocalFileSystem(), (rest if scheme == "file" else path)
    return fs.FileSystem.from_uri(quote(path, safe=":/"))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            system, at = open_system(path)
            with system.open_input_stream(at) as file:
                text = file.read().decode(errors="replace")
            yield pa.RecordBatch.from_pydict({"path": pa.array([path], pa.string()), "content": pa.array([text], pa.string())})
