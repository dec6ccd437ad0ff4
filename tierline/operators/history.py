"""The history of members: where they were and which tier they had, and when.

The current-member dimension keeps one row per member.  Here each member's
records become periods, so that what happened on a day can be counted under the
country and tier of that day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.dimension import STATE_ORDER, staged_states, state_from_current
from tierline.operators.ranking import descending, top_per_key
from tierline.operators.skew import join_spreading_hot_keys


def periods(current: DataFrame, eligible_rows: DataFrame) -> DataFrame:
    """Periods of constant country and tier per member, from the stored
    dimension and all eligible staged records.

    Of the records with one enrolment date only the one that the dimension would
    keep counts, so a member has at most one state a day and the last period is
    that of the rebuilt dimension.  ``valid_to`` is the first day of the next
    period, NULL for the last.  Records are reduced to one a day before they meet
    in a task per member, however many a pooled account has.
    """
    records = state_from_current(current).unionByName(staged_states(eligible_rows))
    daily = top_per_key(records, ["member_id", "enrollment_date"], descending(STATE_ORDER))
    by_day = Window.partitionBy("member_id").orderBy("enrollment_date")
    place = F.struct("country", "tier_code")
    # The struct of the day before is NULL only where there is none.
    before = F.lag(place).over(by_day)
    starts = daily.select(
        "member_id", F.col("enrollment_date").alias("valid_from"), "country", "tier_code",
        (before.isNull() | ~before.eqNullSafe(place)).alias("_starts"),
    ).where("_starts")
    return starts.select(
        "member_id", "valid_from",
        F.lead("valid_from").over(Window.partitionBy("member_id").orderBy("valid_from")).alias("valid_to"),
        "country", "tier_code",
    )


def at_date(rows: DataFrame, history: DataFrame, date: str, hot: dict) -> DataFrame:
    """``rows`` with the ``country``, ``tier_code`` and ``valid_from`` of their
    member's period that holds ``date``; all NULL where there is none.

    A member's periods travel as one array, so the join is by member_id alone:
    it gives each row once and neither multiplies rows by periods nor compares
    ranges between tasks.  ``hot`` are the shares of members with many rows (see
    ``tierline.operators.skew``), which are spread over several tasks.
    """
    period = F.struct("valid_from", "valid_to", "country", "tier_code")
    members = history.groupBy("member_id").agg(F.collect_list(period).alias("_periods"))
    joined = join_spreading_hot_keys(rows, members, "member_id", "left", hot)
    day = F.col(date)
    holds = F.filter("_periods", lambda p: (p["valid_from"] <= day) & (p["valid_to"].isNull() | (day < p["valid_to"])))
    found = joined.withColumn("_period", F.get(holds, F.lit(0)))
    return found.select(*rows.columns, "_period.country", "_period.tier_code", "_period.valid_from")
