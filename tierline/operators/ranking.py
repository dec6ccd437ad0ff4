"""Latest-record-wins ranking: one record per member.

The ranking is a total order (enrolment date, flight date with NULL lowest,
ingestion time, source file, line number, all descending), so the winner never
depends on row order or partitioning.  ``row_number() == 1`` over a window is
planned by Spark as a group limit that keeps one row per member *before* the
shuffle as well as after it, so a member with a huge number of records does
not send them all to one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The ranking of member records, best first (all descending, NULL last).
RANK_COLUMNS = ("enrollment_date", "flight_date", "ingestion_ts", "source_file", "line_no")


def descending(columns) -> list:
    """Sort keys for ``columns``, each descending with NULL last."""
    return [F.col(c).desc_nulls_last() for c in columns]


def top_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep the first row per key under ``order``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_record_wins(staged: DataFrame) -> DataFrame:
    """Each member's best record of any quality; NULL ids are left out."""
    return top_per_key(staged.where(F.col("member_id").isNotNull()), "member_id", descending(RANK_COLUMNS))


def latest_valid_record(eligible_rows: DataFrame) -> DataFrame:
    """Each member's best eligible record (validate first, then rank)."""
    return top_per_key(eligible_rows.where(F.col("member_id").isNotNull()), "member_id", descending(RANK_COLUMNS))
