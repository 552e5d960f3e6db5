"""Writing result tables into versioned run folders, and summarising what was written.

A job never deletes or overwrites earlier output.  Each run writes its tables into a
fresh folder ``<base>/runs/<run id>/`` and, once every table is complete, records the
run in ``<base>/committed/<run id>``.  The latest committed run is the current
output, so a rerun replaces the results as readers see them, a run stopped midway
leaves the previous results in place, and nothing is ever appended twice.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.session import shared_folder


def new_run_id() -> str:
    """A run id that sorts by start time (UTC, microseconds) and is unique."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now % 1 * 1e6):06d}"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class Run:
    """One run of a writing job below ``base``: fresh table paths and a commit."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark = spark
        self.base = base.rstrip("/")
        self.run_id = new_run_id()
        self.folder = f"{self.base}/runs/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer needs."""
        hpath, fs = file_system(self.spark, self.path(name))
        fs.delete(hpath, True)

    def commit(self) -> None:
        """Record the run as complete; call after every table is written."""
        self.spark.createDataFrame([(self.run_id,)], "value STRING").coalesce(1).write.text(
            f"{self.base}/committed/{self.run_id}"
        )


def latest_run_folder(spark: SparkSession, base: str) -> str | None:
    """The folder of the latest committed run below ``base``, or None."""
    base = base.rstrip("/")
    committed = complete_folders(spark, f"{base}/committed/*")
    return f"{base}/runs/{max(committed)}" if committed else None


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table.

    The path must not exist (fresh run folders guarantee that).  The returned
    DataFrame reads the written files with the known schema (no footer inference),
    so later steps start from storage instead of recomputing the plan's lineage.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared folder and read back.

    For a result that several branches of a plan read: it is computed once, columns are
    still pruned, and Spark knows its size when it chooses how to join it.
    """
    run = Run(df.sparkSession, f"{shared_folder(df.sparkSession)}/tablewise/work")
    return write_table(df, run.path(name))


def written_counts(
    spark: SparkSession, outputs: dict[str, str], label: str = "output"
) -> DataFrame:
    """One row per written table: its name (column ``label``) and ``n_rows``.

    Counts come from the written Parquet files, in the order of ``outputs``.
    """
    parts = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias(label), F.lit(i).alias("_pos"), "n_rows")
        for i, (name, path) in enumerate(outputs.items())
    ]
    return reduce(DataFrame.unionByName, parts).orderBy("_pos").drop("_pos")


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    hpath, fs = file_system(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system Spark can reach."""
    hpath, fs = file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders matching ``pattern`` that hold a complete table, in order."""
    hpath, fs = file_system(spark, f"{pattern}/_SUCCESS")
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(hpath) or [])


def write_bytes(spark: SparkSession, path: str, data: bytes) -> str:
    """Write one file at a new ``path`` on any file system Spark can reach.

    The file appears complete or not at all: it is written beside its place and renamed.
    """
    hpath, fs = file_system(spark, path)
    part, _ = file_system(spark, f"{path}.{uuid.uuid4().hex[:8]}.part")
    out = fs.create(part, False)
    try:
        out.write(data)
    finally:
        out.close()
    if not fs.rename(part, hpath):
        raise FileExistsError(path)
    return path


def plain_path(spark: SparkSession, path: str) -> str:
    """``path`` in full, without the scheme and host of its file system."""
    hpath, fs = file_system(spark, path)
    return fs.makeQualified(hpath).toUri().getPath()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """All data files below ``path``, in order; names that begin with ``_`` or ``.`` are
    left out, as Spark's readers do."""
    hpath, fs = file_system(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toString())
    return sorted(found)


def first_lines(spark: SparkSession, path: str) -> dict[str, str | None]:
    """The first line of every data file below ``path``; None for an empty file.

    Reads a few kilobytes of each file, many files at a time, whatever their size.
    """
    jvm = spark.sparkContext._jvm

    def first(file: str) -> str | None:
        hpath, fs = file_system(spark, file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    files = list_files(spark, path)
    with ThreadPoolExecutor(max_workers=16) as pool:
        return dict(zip(files, pool.map(first, files), strict=True))
