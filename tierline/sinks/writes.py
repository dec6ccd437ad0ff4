"""Partitioned Parquet writes with explicit replacement rules.

* ``write_snapshot`` replaces a whole dataset (a snapshot such as the current
  members by country: a member who moved must leave the old partition).
* ``replace_partitions`` replaces only the partitions present in the data
  (dynamic partition overwrite), leaving all others untouched.
* ``replace_partition`` replaces one named partition even when the new data
  is empty, which dynamic overwrite alone would leave untouched.
* ``rewrite_partitions`` does so for several ones that the data is read from.
* ``append_by_name`` appends rows matched to the table's columns by name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sinks.workspace import run_folder

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def finished_folders(spark: SparkSession, pattern: str) -> list:
    """Folders that match ``pattern`` and whose write has been completed."""
    fs, p = _fs(spark, f"{pattern}/_SUCCESS")
    return [str(f.getPath().getParent()) for f in fs.globStatus(p) or []]


def _cols(partition_by) -> list:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def rebalanced(df: DataFrame, partition_by) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    Without it every task writes a file for every partition value it holds,
    so tasks x values small files appear.  The ``rebalance`` hint shuffles by
    the partition columns and lets adaptive execution split a value that is
    too large for one task, so a hot value does not become one huge task.
    """
    return df.hint("rebalance", *_cols(partition_by))


def write_snapshot(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace everything under ``path``, whatever the session's own mode of
    overwriting partitions: a member that moved must leave the old partition."""
    if partition_by:
        rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*_cols(partition_by)).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    cols = _cols(partition_by)
    (
        rebalanced(df, cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols).parquet(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace the partition ``column=value`` with the rows of ``df`` for it,
    emptying it when there are none.

    With rows, the write is a dynamic partition overwrite: files are staged
    and swapped in when the job commits, so a job that fails half way (an
    executor lost for good) leaves the previous partition intact.  Only an
    empty corrected batch is written as an explicit empty partition.
    """
    rows = df.where(F.col(column) == F.lit(value))
    if rows.isEmpty():
        rows.drop(column).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
    else:
        replace_partitions(rows, path, column)


def rewrite_partitions(df: DataFrame, path: str, column: str, values) -> None:
    """Make ``df``, which may read from ``path``, all that the partitions
    ``values`` hold; those without rows are emptied.

    The rows are written aside first.  Then each partition is either the old or
    the new one, so a stopped call can be repeated.
    """
    spark = df.sparkSession
    rows = materialize(df, run_folder(spark, "rewritten"))
    replace_partitions(rows, path, column)
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    for value in values:
        if value not in filled:
            replace_partition(rows, path, column, value)


def append_by_name(df: DataFrame, path: str, columns, partition_by=None) -> None:
    """Append rows with the table's columns, matched by name, in table order."""
    rows = df.select(*columns)
    if partition_by:
        rebalanced(rows, partition_by).write.mode("append").partitionBy(*_cols(partition_by)).parquet(path)
    else:
        rows.write.mode("append").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned dataset with a supplied schema, so partition values
    such as ``batch_id=20240101`` keep their declared type."""
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it read back.

    Used where several actions consume the same intermediate result (staging,
    the fact): they then read the written table instead of recomputing its
    whole lineage, and the lineage is cut, so a lost executor costs a re-read
    rather than a recomputation from the landed files.
    """
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)
