"""Nested redemption JSON files read with the fixed document schema.

JSON lines are the preferred framing at scale: the files are read as text,
which splits across tasks, and each line is parsed with the fixed schema;
lines that are not well-formed JSON objects are kept aside as corrupt
records.  One multi-line array per file is also supported; such a file is
read whole by one task with Spark's JSON reader and its corrupt-record column.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tierline.operators.redemptions import DOC_SCHEMA, parse_lines


def _landing_columns():
    return [
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ingestion_ts"),
    ]


def read_redemption_files(spark: SparkSession, path: str, multiline: bool = False):
    """(documents, corrupt) from JSON files under ``path``.

    ``documents`` has member_id, feed_date, redemptions, source_file,
    line_no (NULL: a split file gives no line positions) and ingestion_ts
    (the file's modification time, when it landed); ``corrupt`` has
    source_file and corrupt_record for unreadable records.
    """
    if not multiline:
        lines = spark.read.text(path).select("value", *_landing_columns()).where(F.trim("value") != "")
        parsed = parse_lines(lines)
        docs = parsed.where(F.col("corrupt_record").isNull()).select(
            "member_id", "feed_date", "redemptions", "source_file", "line_no", "ingestion_ts"
        )
        corrupt = parsed.where(F.col("corrupt_record").isNotNull()).select("source_file", "corrupt_record")
        return docs, corrupt
    schema = f"{DOC_SCHEMA}, corrupt_record string"
    raw = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_record")
        .json(path)
        .select("*", *_landing_columns())
    )
    # Spark refuses queries over only the corrupt column of a raw JSON scan;
    # a reliable checkpoint of the (one task per file) scan lifts that.
    raw = raw.checkpoint(eager=True)
    docs = raw.where(F.col("corrupt_record").isNull()).drop("corrupt_record")
    corrupt = raw.where(F.col("corrupt_record").isNotNull()).select("source_file", "corrupt_record")
    return docs, corrupt
