"""Session helpers: the shared folder for checkpoints and stored job state."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


# Settings for large runs: adaptive execution re-plans joins and partition counts from
# runtime sizes, splits skewed shuffle partitions (a run holding a large share of rows)
# and broadcasts only sides measured under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs that store state or cut lineage write only below it."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster")
    return d


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept as Parquet in a new folder below the checkpoint folder, for
    methods that read them many times. Each reading takes only the columns that it needs, which a
    checkpoint doesn't offer."""
    path = os.path.join(checkpoint_root(rows.sparkSession), "diaspark", "rows", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """The state of the files below a path: their names, sizes and times."""
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1("\x00".join(map(str, files.agg(F.count("*"), F.sum(mark)).first())).encode()).hexdigest()[:16]


def state_dir(spark: SparkSession, job: str, *key: str) -> str:
    """A folder for what one job keeps, below the checkpoint folder. It belongs to the library
    version and to ``key``, for example the folder of input tables."""
    from diaspark import __version__

    token = hashlib.sha1("\x00".join(key).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "diaspark", f"v{__version__}", job, token)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over given input folders, so that a rerun or restart finds its earlier
    state. When any input file changes, the job starts anew."""
    return state_dir(spark, job, *(x for folder in inputs for x in (os.path.abspath(folder), fingerprint(spark, folder))))


def path_exists(spark: SparkSession, path: str, kind: str = "parquet", part: str = "") -> bool:
    """Whether a table stored as ``kind`` exists at ``path``, or in its folder ``part`` (any file
    system that Spark reads)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format(kind).load(os.path.join(path, part) if part else path).schema
        return True
    except AnalysisException:
        return False
