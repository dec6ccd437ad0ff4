"""Periods of members who move, and what happened on a day under them."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tierline.operators import history
from tierline.operators.dimension import DIM_COLUMNS
from tierline.operators.staging import STAGED_COLUMNS
from tierline.plans import queries

D = dt.date


def _rows(spark, columns, schema, rows):
    """Made-up members: only the columns named in ``schema`` have values."""
    frame = spark.createDataFrame(rows, schema)
    types = {"stale_member": "boolean", "line_no": "bigint", "ingestion_ts": "timestamp_ntz", "post_code": "bigint", "age": "bigint",
             "flight_date": "date", "dob": "date", "updated_ts": "timestamp_ntz"}
    return frame.select(*[F.col(c) if c in frame.columns else F.lit(None).cast(types.get(c, "string")).alias(c) for c in columns])


def test_a_member_who_moves_there_and_back(spark):
    current = _rows(spark, DIM_COLUMNS, "member_id string, enrollment_date date, country string, tier_code string", [
        ("1", D(2020, 1, 1), "USA", "SLV"), ("2", D(2020, 1, 1), None, "GLD"), ("3", D(2020, 1, 1), "IND", "GLD")])
    feed = _rows(spark, STAGED_COLUMNS, "member_id string, enrollment_date date, country string, tier_code string, source_file string", [
        ("1", D(2022, 5, 1), "AUS", "SLV", "a"),
        ("1", D(2021, 1, 1), "USA", "SLV", "b"),  # late file, same place: extends the first period
        ("1", D(2023, 2, 1), "USA", "SLV", "c"), ("1", D(2023, 2, 1), "USA", "SLV", "c"),
        ("1", D(2022, 5, 1), "GBR", "SLV", "A"),  # same day, ranked lower
        ("2", D(2021, 1, 1), None, "GLD", "a"), ("2", D(2022, 1, 1), None, None, "a")])
    periods = history.periods(current, feed)
    assert sorted(map(tuple, periods.where("member_id != '3'").collect()), key=str) == sorted([
        ("1", D(2020, 1, 1), D(2022, 5, 1), "USA", "SLV"), ("1", D(2022, 5, 1), D(2023, 2, 1), "AUS", "SLV"),
        ("1", D(2023, 2, 1), None, "USA", "SLV"), ("2", D(2020, 1, 1), D(2022, 1, 1), None, "GLD"), ("2", D(2022, 1, 1), None, None, None)], key=str)

    days = [("1", D(2019, 12, 31)), ("1", D(2022, 4, 30)), ("1", D(2022, 5, 1)), ("1", D(2024, 1, 1)), ("1", None), (None, D(2024, 1, 1)), ("9", D(2024, 1, 1))]
    spent = spark.createDataFrame([(k, *x) for k, x in enumerate(days * 3)], "k int, member_id string, day date")
    for hot in ({}, {"1": 0.6}):
        found = {r.k: (r.country, r.valid_from) for r in history.at_date(spent, periods, "day", hot).collect()}
        assert found == {k: [(None, None), ("USA", D(2020, 1, 1)), ("AUS", D(2022, 5, 1)), ("USA", D(2023, 2, 1)), (None, None), (None, None), (None, None)][k % 7] for k in range(21)}


def test_last_period_is_the_rebuilt_dimension(spark, sf001):
    periods = queries.member_history(spark, sf001)
    last = periods.where("valid_to is null").select("member_id", "country", "tier_code")
    assert rows_of_spark(last) == rows_of_spark(queries.rebuild_current_members(spark, sf001).select("member_id", "country", "tier_code"))
    assert periods.where("valid_to <= valid_from").isEmpty()
