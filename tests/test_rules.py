"""Column rules on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierline.functions import dates
from tierline.functions.derive import age_at, stale_at, stale_label
from tierline.operators import dimension, quality, ranking, redemptions, staging
from tierline.operators.layouts import layout_for_country

D = dt.date


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_iso_dates_strict(spark):
    got = one_col(spark, ["2021-01-05", "2021-13-13", "2023-02-30", " 2021-01-05", "NULL", None, "2021/01/05"],
                  dates.iso_date)
    assert got == [D(2021, 1, 5), None, None, None, None, None, None]


def test_aus_dates_pad_only_seven_digits(spark):
    got = one_col(spark, ["6152022", "06152022", "1152022", "8202022", "615202", "123456789", "06-15-2022", "", None,
                          "00000000"], dates.month_first_digits_date)
    assert got == [D(2022, 6, 15), D(2022, 6, 15), D(2022, 1, 15), D(2022, 8, 20)] + [None] * 6


def test_ind_dates_month_first(spark):
    got = one_col(spark, ["12/1/1998", "1/1/2022", "6/15/2022", "03/5/2022", "13/1/2022", "2/30/2021",
                          "2022-01-01", "N/A", "001/01/2022"], dates.month_first_slash_date)
    assert got == [D(1998, 12, 1), D(2022, 1, 1), D(2022, 6, 15), D(2022, 3, 5)] + [None] * 5


def test_day_first_compact_dates(spark):
    assert one_col(spark, ["15062022", "30022022", "2022061"], dates.compact_dmy_date) == [D(2022, 6, 15), None, None]


@pytest.mark.parametrize("dob, as_of, age", [
    (D(2000, 2, 29), "2021-02-28", 21),
    (D(2000, 2, 29), "2024-02-28", 23),
    (D(2000, 2, 29), "2024-02-29", 24),
    (D(1990, 7, 1), "2024-07-01", 34),
    (D(1990, 7, 2), "2024-07-01", 33),
    (D(2025, 1, 1), "2024-07-01", -1),
    (None, "2024-07-01", None),
])
def test_age_in_completed_years(spark, dob, as_of, age):
    df = spark.createDataFrame([(dob,)], "d date")
    assert df.select(age_at("d", as_of)).collect()[0][0] == age


def test_staleness_boundary(spark):
    df = spark.createDataFrame([(D(2022, 5, 17),), (D(2022, 5, 16),), (None,), (D(2022, 9, 1),)], "f date")
    got = [r[0] for r in df.select(stale_at("f", "2022-08-15")).collect()]
    assert got == [False, True, None, False]
    labels = [r[0] for r in df.select(stale_label(stale_at("f", "2022-08-15"))).collect()]
    assert labels == ["ACTIVE", "STALE", "UNKNOWN", "ACTIVE"]


def _usa(spark, rows):
    cols = "unique_id string, member_name string, tier_type string, date_of_birth string, date_of_enrollment string, " \
           "date_of_flight string, source_file string, load_batch_id string, line_no bigint, ingestion_ts timestamp_ntz"
    return spark.createDataFrame(rows, cols)


TS = dt.datetime(2024, 1, 2)


def test_flags_never_null_and_split_keeps_every_row(spark):
    rows = [
        (" 7 ", " Ann ", "plt", "2000-01-01", "2020-01-01", "2021-01-01", "f1", "20240101", 2, TS),
        ("8", "Bo", None, "nUlL", "2020-01-01", "", "f1", "20240101", 3, TS),
        ("", "Cy", "GLD", None, "2020-01-01", "2019-01-01", "f1", "20240101", 4, TS),
        (None, "   ", " slv ", "2030-01-01", "2021-13-13", None, "f1", "20240101", 5, TS),
    ]
    staged = staging.stage_layout(_usa(spark, rows), "usa", "2024-07-01")
    flagged = quality.with_flags(staged, "2024-07-01").collect()
    for r in flagged:
        for f in ("dq_member_id_missing", "dq_name_missing", "dq_enrollment_missing", "dq_invalid_tier",
                  "dq_flight_before_enrollment", "dq_future_dob"):
            assert r[f] is not None
    assert flagged[0]["member_id"] == "7" and flagged[0]["member_name"] == "Ann" and flagged[0]["tier_code"] == "PLT"
    valid, rejected = quality.split_valid_rejected(staged, "2024-07-01")
    assert valid.count() + rejected.count() == 4
    assert [r["member_id"] for r in valid.collect()] == ["7"]


def test_invalid_newest_record_does_not_hide_older_valid_one(spark):
    rows = [
        ("1", "Old", "GLD", None, "2020-01-01", "2020-02-01", "f1", "20240101", 2, TS),
        ("1", "New", "BRZ", None, "2022-01-01", "2022-02-01", "f2", "20240102", 2, TS),
    ]
    staged = staging.stage_layout(_usa(spark, rows), "usa", "2024-07-01")
    valid_first = ranking.latest_valid_record(quality.eligible(staged, "2024-07-01")).collect()
    assert [r["member_name"] for r in valid_first] == ["Old"]
    rank_first = quality.eligible(ranking.latest_record_wins(staged), "2024-07-01").collect()
    assert rank_first == []


def test_country_move_latest_enrolment_wins(spark):
    usa = staging.stage_layout(_usa(spark, [("1", "A", "GLD", None, "2022-01-01", None, "u", "20240101", 2, TS)]),
                               "usa", "2024-07-01")
    ind_cols = "id string, name string, dob string, tier_code string, enrollment_date string, " \
               "individual_or_corporate string, flight_date string, source_file string, load_batch_id string, " \
               "line_no bigint, ingestion_ts timestamp_ntz"
    ind_raw = spark.createDataFrame([("1", "A", None, "SLV", "6/1/2022", "I", None, "i", "20240101", 2, TS)], ind_cols)
    ind = staging.stage_layout(ind_raw, "ind", "2024-07-01")
    top = ranking.latest_valid_record(quality.eligible(usa.unionByName(ind), "2024-07-01")).collect()
    assert [(r["member_id"], r["country"]) for r in top] == [("1", "IND")]


def test_full_tie_is_broken_by_file_and_line(spark):
    rows = [
        ("1", "A", "GLD", None, "2022-01-01", "2022-02-01", "f1", "20240101", 9, TS),
        ("1", "B", "GLD", None, "2022-01-01", "2022-02-01", "f2", "20240101", 2, TS),
        ("1", "C", "GLD", None, "2022-01-01", "2022-02-01", "f2", "20240101", 3, TS),
    ]
    staged = staging.stage_layout(_usa(spark, rows), "usa", "2024-07-01")
    for parts in (1, 3):
        top = ranking.latest_record_wins(staged.repartition(parts)).collect()
        assert [r["member_name"] for r in top] == ["C"]


def test_unknown_country_code_is_refused():
    with pytest.raises(ValueError):
        layout_for_country("FRA")


DIM_COLS = ", ".join(f"{c} {t}" for c, t in [
    ("member_id", "string"), ("member_name", "string"), ("enrollment_date", "date"), ("flight_date", "date"),
    ("tier_code", "string"), ("agent_name", "string"), ("state", "string"), ("country", "string"),
    ("post_code", "bigint"), ("dob", "date"), ("active_member", "string"), ("age", "bigint"),
    ("stale_member", "boolean"), ("updated_ts", "timestamp_ntz")])


def test_upsert_updates_inserts_keeps_and_takes_nulls(spark):
    old_ts = dt.datetime(2023, 1, 1)
    current = spark.createDataFrame([
        ("1", "Keep", D(2010, 1, 1), None, "GLD", "agent", None, "USA", 1, None, "Y", None, None, old_ts),
        ("2", "Old", D(2010, 1, 1), None, "GLD", "agent", None, "USA", 1, None, "Y", None, None, old_ts),
    ], DIM_COLS)
    source = spark.createDataFrame([
        ("2", "New", D(2012, 1, 1), None, "SLV", None, None, "IND", None, None, None, None, None, None),
        ("3", "Ins", D(2013, 1, 1), None, "PLT", None, None, "AUS", None, None, None, None, None, None),
    ], DIM_COLS).drop("updated_ts")
    run = dt.datetime(2024, 7, 1)
    out = {r["member_id"]: r for r in dimension.upsert(current, source, run).collect()}
    assert set(out) == {"1", "2", "3"}
    assert out["1"]["member_name"] == "Keep" and out["1"]["updated_ts"] == old_ts
    assert out["2"]["member_name"] == "New" and out["2"]["agent_name"] is None and out["2"]["country"] == "IND"
    assert out["2"]["updated_ts"] == run and out["3"]["updated_ts"] == run


def test_guarded_merge_ignores_older_and_repeated_records(spark):
    current = spark.createDataFrame([
        ("1", "Stored", D(2020, 1, 1), D(2020, 2, 1), "GLD", None, None, "USA", None, None, None, None, None,
         dt.datetime(2023, 1, 1)),
    ], DIM_COLS)
    state = dimension.state_from_current(current)
    staged_cols = "member_id string, member_name string, enrollment_date date, flight_date date, tier_code string, " \
                  "agent_name string, state string, country string, post_code bigint, dob date, active_member string, " \
                  "age bigint, stale_member boolean, ingestion_ts timestamp_ntz, source_file string, line_no bigint"
    older = spark.createDataFrame([("1", "Older", D(2019, 1, 1), None, "SLV", None, None, "IND", None, None, None,
                                    None, None, TS, "f", 2)], staged_cols)
    newer = spark.createDataFrame([("1", "Newer", D(2021, 1, 1), None, "SLV", None, None, "IND", None, None, None,
                                    None, None, TS, "f", 3)], staged_cols)
    s1 = dimension.merge_guarded(state, dimension.candidates_from_staged(older))
    assert s1.collect()[0]["member_name"] == "Stored"
    s2 = dimension.merge_guarded(s1, dimension.candidates_from_staged(newer))
    s3 = dimension.merge_guarded(s2, dimension.candidates_from_staged(newer))
    s4 = dimension.merge_guarded(s3, dimension.candidates_from_staged(older))
    assert [r["member_name"] for r in s4.collect()] == ["Newer"]


def test_flatten_outer_keeps_empty_documents(spark):
    schema = ("member_id string, feed_date string, redemptions array<struct<txn_id:string,txn_date:string,"
              "partner:string,miles_redeemed:bigint,status:string>>, source_file string, load_batch_id string, "
              "line_no bigint, ingestion_ts timestamp_ntz")
    docs = spark.createDataFrame([
        (" 1 ", "20240101", [(" RX1 ", "20240101", "P", 100, " pending ")], "f", "20240101", 1, TS),
        ("2", "2024-01-01", None, "f", "20240101", 2, TS),
        ("", "20240101", [], "f", "20240101", 3, TS),
    ], schema)
    got = [tuple(r) for r in redemptions.flatten_outer(docs).select(*redemptions.TXN_COLUMNS).collect()]
    assert got == [
        ("1", D(2024, 1, 1), "RX1", D(2024, 1, 1), "P", 100, "PENDING"),
        ("2", None, None, None, None, None, None),
        (None, D(2024, 1, 1), None, None, None, None, None),
    ]


def test_partner_lines_by_path(spark):
    # Made-up partner lines, including a truncated one and markup.
    lines = spark.createDataFrame([
        ('{"member_id": 5, "feed_date": "20240101", "redemptions": [{"txn_id": " RX1 ", "miles_redeemed": "7000"},'
         ' {"txn_id": null}, {"miles_redeemed": 1}, {"txn_id": "RX2", "miles_redeemed": 7000.5}], "channel": "x"}',),
        ('{"member_id": "6", "redemptions": []}',),
        ('{"member_id": "7", "feed_da',),
        ("<!-- upstream gateway error -->",),
    ], "value string").select(
        F.lit("landing/partner_api/20240101/a.jsonl").alias("source_file"), F.lit(1).cast("bigint").alias("line_no"),
        F.lit(TS).alias("ingestion_ts"), "value")
    got = [tuple(r) for r in redemptions.flatten_variant(lines).select("member_id", "txn_id", "miles_redeemed").collect()]
    assert got == [("5", "RX1", 7000), ("5", "RX2", None)]
    assert redemptions.corrupt_lines(lines).count() == 2
    parsed = redemptions.parse_lines(lines).collect()
    assert parsed[0]["corrupt_record"] is None and parsed[0]["redemptions"][0]["miles_redeemed"] is None
    assert parsed[2]["corrupt_record"] == '{"member_id": "7", "feed_da' and parsed[2]["member_id"] is None


def test_first_copy_keeps_exactly_one_copy(spark):
    rows = spark.createDataFrame([
        ("RX1", TS, "f", 1, 0), ("RX1", TS, "f", 1, 0), ("RX1", TS, "f", 2, 0), ("RX2", TS, "g", 1, 0),
        (None, TS, "h", 1, 0),
    ], "txn_id string, ingestion_ts timestamp_ntz, source_file string, line_no bigint, pos int")
    got = redemptions.first_copy_flag(redemptions.numbered(rows)).groupBy("txn_id").agg(F.count_if("is_first_copy").alias("n")).collect()
    assert {r[0]: r[1] for r in got} == {"RX1": 1, "RX2": 1, None: 0}


def test_foreign_layout_table_is_refused(spark):
    from tierline.operators.layouts import LAYOUTS, normalize

    aus_like = spark.createDataFrame([("1", "A", "PLT", "6152022", None, "f", "20240101", 2, TS)],
                                     "id string, name string, tier_code string, enrollment_date string, "
                                     "flight_date string, source_file string, load_batch_id string, line_no bigint, "
                                     "ingestion_ts timestamp_ntz")
    with pytest.raises(ValueError):
        normalize(aus_like, LAYOUTS["usa"])


def test_country_job_rank_first_option(spark):
    from tierline.plans.jobs import run_member_country_job

    rows = [
        ("1", "Old", "GLD", None, "2020-01-01", "2020-02-01", "f1", "20240101", 2, TS),
        ("1", "New", "BRZ", None, "2022-01-01", "2022-02-01", "f2", "20240102", 2, TS),
        ("2", "Two", "SLV", None, "2021-01-01", None, "f1", "20240101", 3, TS),
    ]
    valid, rejected = run_member_country_job(_usa(spark, rows), "USA", "2024-07-01")
    assert sorted(r["member_name"] for r in valid.collect()) == ["Old", "Two"]
    valid, _ = run_member_country_job(_usa(spark, rows), "USA", "2024-07-01", rank_first=True)
    assert sorted(r["member_name"] for r in valid.collect()) == ["Two"]
    assert [r["reasons"] for r in rejected.collect()] == ["dq_invalid_tier"]
