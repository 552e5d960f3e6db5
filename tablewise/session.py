"""Session helpers: a local session for development and the shared output folder."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tablewise")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and streaming checkpoints.

    This is the folder named by ``spark.checkpoint.dir`` (or set later with
    ``SparkContext.setCheckpointDir``); every executor can reach it, unlike a
    machine-local temporary folder.  Jobs that write results put them below it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


# Version of the output layout below the shared folder; a change in how jobs lay out
# their outputs or streaming state takes a new version, so old state is never misread.
OUTPUT_LAYOUT = "v3"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of one job over one input folder.

    The input path is part of the name, so the same job over two inputs never shares
    outputs or streaming progress.
    """
    tag = re.sub(r"[^A-Za-z0-9]+", "_", source.rstrip("/").split("/")[-1])[-40:]
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/tablewise/{OUTPUT_LAYOUT}/{job}/{tag}-{digest}"
