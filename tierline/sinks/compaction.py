"""Rewrite a partitioned dataset with many small files into fewer files.

The copy goes to a new path and the original is left in place until the copy
is complete.  Each partition value gets at most ``ceil(rows / max_rows)`` files:
its rows are counted first, then dealt evenly over as many buckets, and one
shuffle by value and bucket brings together what is written to one file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def compact(spark: SparkSession, source: str, target: str, partition_col: str, schema: str,
            max_rows: int = 1_000_000) -> DataFrame:
    """Compact ``source`` into ``target`` and return the target read back."""
    rows = spark.read.schema(schema).parquet(source)
    # One row for each partition value; NULL is a value of its own.
    sizes = rows.groupBy(F.col(partition_col).alias("_value")).agg(F.ceil(F.count(F.lit(1)) / max_rows).alias("_files"))
    dealt = rows.join(sizes, F.col(partition_col).eqNullSafe(F.col("_value"))).withColumn(
        "_bucket", F.monotonically_increasing_id() % F.col("_files")
    )
    out = dealt.repartition(partition_col, "_bucket").select(*rows.columns)
    out.write.mode("error").partitionBy(partition_col).parquet(target)
    return spark.read.schema(schema).parquet(target)
