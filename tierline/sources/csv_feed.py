"""Headed member CSV files of one layout, every column read as text.

Files are read as lines, so a large file is scanned by many tasks.  Fields may
hold line breaks inside quotes, and a record then goes on in the next line, maybe
in another task's part of the file.  A first pass counts lines and quotes of each
part; running sums over the parts tell every task on which line its part begins
and whether it begins inside a quoted field.

Every file's header is checked against the layout, as values would otherwise be
bound to the wrong columns by position.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.layouts import LAYOUTS

_OPTIONS = {"mode": "FAILFAST", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scan_member_files(spark: SparkSession, path: str, layout_name: str) -> DataFrame:
    """Read headed CSV files of one layout with every column as text, the file
    each record came from (``source_file``) and the line on which it begins
    (``line_no``).  Text keeps its surrounding spaces.  Fails on a file with
    another header, with a record of another length or with a quote that is never
    closed."""
    columns = LAYOUTS[layout_name].columns
    record = F.from_csv("record", ", ".join(f"`{c}` string" for c in columns), _OPTIONS)
    rows = records(spark, path).where(F.trim("record") != "").select("source_file", "line_no", record.alias("r"))
    named = [F.lower(F.trim(f"r.{c}")) == c.lower() for c in columns]
    fits = F.coalesce(F.array_min(F.array(*named)), F.lit(False))
    foreign = F.raise_error(F.concat(F.lit(f"no {layout_name} header: "), "source_file")).cast("boolean")
    data = F.when(F.col("line_no") > 1, F.lit(True)).when(fits, F.lit(False)).otherwise(foreign)
    return rows.where(data).select("source_file", "line_no", "r.*")


def records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text (``record``) with ``source_file`` and
    ``line_no``.  Quotes inside quoted fields must be doubled, and other fields
    must not hold any."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"')))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("id"), "value", (quotes % 2).alias("odd"),
    )
    # One row for each part of a file; ids rise by one within a part.
    parts = lines.groupBy("source_file", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("odd").alias("odds"), F.min("id").alias("first"))
    file = Window.partitionBy("source_file")
    earlier = file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    unclosed = F.raise_error(F.concat(F.lit("a quote is never closed in "), "source_file")).cast("bigint")

    def before(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    placed = parts.select(
        "source_file", "part", "odds", (before("n") - F.col("first") + 1).alias("shift"),
        F.when(F.sum("odds").over(file) % 2 == 0, before("odds")).otherwise(unclosed).alias("odds_before"),
    )
    lines = lines.join(placed, ["source_file", "part"]).withColumn("line_no", F.col("id") + F.col("shift"))

    # Lines with an odd number of quotes begin and end the records of several
    # lines in turn.  Parts without one, outside of a record, need no ordering.
    plain = (F.col("odds") == 0) & (F.col("odds_before") % 2 == 0)
    running = Window.partitionBy("source_file", "part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    mixed = lines.where(~plain).withColumn("before", F.col("odds_before") + F.coalesce(F.sum("odd").over(running), F.lit(0)))
    broken = (F.col("before") % 2 == 1) | (F.col("odd") == 1)
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda x: x["value"]), "\n")
    joined = mixed.where(broken).groupBy("source_file", F.floor(F.col("before") / 2)).agg(F.min("line_no").alias("line_no"), text.alias("value"))
    whole = lines.where(plain).select("source_file", "line_no", "value")
    every = whole.unionByName(mixed.where(~broken).select(*whole.columns)).unionByName(joined.select(*whole.columns))
    return every.select("source_file", "line_no", F.regexp_replace("value", "\r$", "").alias("record"))
