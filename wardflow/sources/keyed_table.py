"""A table with one row per key that merges keep up to date.

Rows lie in buckets by a hash of their key.  Each version names the folder of every
bucket, so a merge writes only the buckets in which a row really changes, and readers
see the table before the merge or after it, never a part of it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.sources.sinks import current_version, publish_version, stored
from wardflow.sources.tables import first_per_key, source_position

BUCKET = "_bucket"


class KeyedTable:
    """The table under ``path``; ``buckets`` counts only for a table that does not exist yet.

    Choose as many buckets as keep one bucket small enough for one task to write.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def current(self) -> DataFrame | None:
        """All rows, or None before the first merge."""
        version = current_version(self.spark, self.path)
        return self._rows(version, set(version["folders"])) if version else None

    def merge(self, batch: DataFrame) -> set[int]:
        """Add a batch and return the buckets that were written.

        Of all rows with one key, merged before or now, the first in source order stays.
        Rows without a key are dropped.  A batch that was merged before changes nothing.
        """
        version = current_version(self.spark, self.path)
        first = version is None
        if first:
            version = {"buckets": self.buckets, "schema": batch.schema.json(), "folders": {}}
        bucket = F.pmod(F.xxhash64(self.key), F.lit(version["buckets"])).cast("int")
        incoming = stored(first_per_key(batch, [self.key]).withColumn(BUCKET, bucket), "incoming")
        known = self._rows(version, _buckets(incoming)).select(self.key, source_position().alias("_known"))
        changes = stored(incoming.join(known, self.key, "left").where(
            F.col("_known").isNull() | (source_position() < F.col("_known"))).drop("_known"), "merge-changes")
        written = _buckets(changes)
        if written:
            kept = self._rows(version, written).join(changes.select(self.key), self.key, "left_anti")
            folder = f"{self.path}/rows-{uuid.uuid4().hex[:12]}"
            rows = kept.withColumn(BUCKET, bucket).unionByName(changes)
            rows.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(folder)
            version["folders"] |= {str(b): f"{folder}/{BUCKET}={b}" for b in written}
        if written or first:
            publish_version(self.spark, self.path, version)
        return written

    def _rows(self, version: dict, buckets: set) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(version["schema"]))
        folders = [folder for b, folder in version["folders"].items() if b in {str(x) for x in buckets}]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)


def _buckets(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select(BUCKET).distinct().collect()}
