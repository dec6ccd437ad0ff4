"""A versioned table on plain Parquet, used for the current-member dimension.

A job must not overwrite the files it is reading, and plain Parquet has no
transactions.  Each new version is written to its own folder; only after the
write has succeeded is a small pointer record written that names it.  Readers
follow the newest pointer, so they never see a half-written version.  One
writer per table is assumed.

With ``bucket_key`` every version is written bucketed by that key and
registered in the session catalog.  A merge that joins the stored version
with a batch on the key then reads the version already partitioned by it:
only the (small) batch side is shuffled, not the whole stored table.  The
merged output of such a join stays grouped by bucket, so writing the next
version adds no shuffle either.
"""

import hashlib

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sinks.writes import path_exists


POINTER_SCHEMA = "seq long, path string, written string, buckets int"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, bucket_key: str = None, buckets: int = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_key = bucket_key
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @property
    def _pointers(self) -> str:
        return f"{self.root}/_versions"

    def current_path(self):
        """Folder of the newest version, None before the first."""
        newest = self._newest()
        return newest and newest["path"]

    def _newest(self):
        if not path_exists(self.spark, self._pointers):
            return None
        rows = (
            self.spark.read.schema(POINTER_SCHEMA).json(self._pointers)
            .orderBy(F.col("seq").desc(), F.col("path").desc()).limit(1).collect()
        )
        return rows[0] if rows else None

    def read(self) -> DataFrame:
        newest = self._newest()
        if newest is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        # Files must be read with the bucket count they were written with; a
        # version that does not tell it is read as plain Parquet.
        if self.bucket_key and newest["buckets"]:
            return self.spark.table(self._register(newest["path"], newest["buckets"]))
        return self.spark.read.parquet(newest["path"])

    @staticmethod
    def _table_name(path: str) -> str:
        return "tierline_state.v_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:20]

    def _ensure_database(self) -> None:
        """The catalog database for bucketed versions, kept in the shared
        folder rather than a warehouse folder under the working directory."""
        from tierline.sinks.workspace import shared_folder

        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS tierline_state LOCATION '{shared_folder(self.spark)}/tierline/_catalog'"
        )

    def _register(self, path: str, buckets: int) -> str:
        """Register a bucketed version in the catalog (once per session)."""
        name = self._table_name(path)
        if not self.spark.catalog.tableExists(name):
            self._ensure_database()
            fields = self.spark.read.parquet(path).schema.fields
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                f"CLUSTERED BY (`{self.bucket_key}`) INTO {buckets} BUCKETS LOCATION '{path}'"
            )
        return name

    def publish(self, df: DataFrame, partition_by=None) -> str:
        """Write ``df`` as a new version, then point readers at it."""
        seq = self._next_seq()
        path = f"{self.root}/v{seq:08d}-{uuid.uuid4().hex[:8]}"
        if self.bucket_key:
            self._ensure_database()
            (
                df.write.mode("error").bucketBy(self.buckets, self.bucket_key)
                .option("path", path).saveAsTable(self._table_name(path))
            )
        else:
            w = df.write.mode("error")
            if partition_by:
                w = w.partitionBy(partition_by)
            w.parquet(path)
        pointer = self.spark.createDataFrame(
            [(seq, path, _dt.datetime.now(_dt.timezone.utc).isoformat(), self.buckets if self.bucket_key else None)], POINTER_SCHEMA
        )
        pointer.coalesce(1).write.mode("append").json(self._pointers)
        return path

    def _next_seq(self) -> int:
        if not path_exists(self.spark, self._pointers):
            return 1
        row = self.spark.read.schema(POINTER_SCHEMA).json(self._pointers).agg(F.max("seq")).collect()[0][0]
        return int(row or 0) + 1
