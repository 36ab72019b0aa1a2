"""Sinks: datasets, evidence, event logs and exports.

Jobs that persist results write under a run folder inside the shared folder
the cluster names in ``spark.checkpoint.dir``, read from the session.  Each run
takes a fresh folder, so publishing never overwrites an earlier run.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session.

    A session without ``spark.checkpoint.dir``, such as a local trial, uses a
    folder in its warehouse, which is shared as well.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_wardflow_shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    return f"{shared_root(spark)}/{kind}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, kind: str, apart_by: str | None = None) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    Rows that differ in ``apart_by`` go to folders of their own.
    """
    path = new_run_dir(df.sparkSession, kind)
    back = df.sparkSession.read.schema(df.schema)
    if apart_by:
        df.write.partitionBy(apart_by).parquet(path)
        return back.parquet(path).select(*df.columns)
    df.write.parquet(path)
    return back.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def _is_non_empty(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and len(fs.listStatus(jpath)) > 0)


def write_dataset(df: DataFrame, path: str, partition_by: str | None = "split", replace: bool = False,
                  fmt: str = "parquet") -> None:
    """Write a dataset, refusing a non-empty target unless ``replace``."""
    spark = df.sparkSession
    if not replace and _is_non_empty(spark, path):
        raise FileExistsError(f"refusing to write into non-empty {path}")
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.format(fmt).save(path)


def write_evidence(sections: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Persist each result section as JSON under the run folder; returns the sections as written."""
    written = {}
    for name, df in sections.items():
        path = os.path.join(run_dir, name)
        df.write.mode("errorifexists").json(path)
        written[name] = df.sparkSession.read.schema(df.schema).json(path)
    return written


def append_events(events: DataFrame, path: str) -> None:
    """Append events to a JSON event log without rewriting what is there."""
    events.write.mode("append").json(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def lit_timestamp(value: str):
    """A UTC instant literal from ISO text."""
    return F.to_timestamp(F.lit(value))


def publish_version(spark: SparkSession, root: str, description: dict) -> None:
    """Make ``description`` the current version of what is published under ``root``.

    Each version is a small file of its own with the next number.  It counts once it is
    complete, so readers see the old version or the new one, and of two writers
    at once the second fails.
    """
    number = max(_version_numbers(spark, root), default=0) + 1
    row = spark.createDataFrame([(json.dumps(description),)], "description string")
    row.coalesce(1).write.mode("errorifexists").text(f"{root}/versions/{number:08d}")


def current_version(spark: SparkSession, root: str) -> dict | None:
    """The description last published under ``root``, or None."""
    complete = [n for n in _version_numbers(spark, root) if path_exists(spark, f"{root}/versions/{n:08d}/_SUCCESS")]
    return json.loads(spark.read.text(f"{root}/versions/{max(complete):08d}").first()[0]) if complete else None


def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    folder = f"{root}/versions"
    if not path_exists(spark, folder):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    return [int(status.getPath().getName()) for status in found]
