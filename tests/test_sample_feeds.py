"""A miniature of the three country feeds and the nested redemption feed,
loaded end to end as of 2022-08-15.  All names and values are made up."""

import datetime as dt

from tierline.operators import dimension, quality, ranking, redemptions, reports, staging

AS_OF = "2022-08-15"
TS = dt.datetime(2022, 8, 15, 1, 0, 0)
LINEAGE = "source_file string, load_batch_id string, line_no bigint, ingestion_ts timestamp_ntz"


def _df(spark, cols, rows, file):
    rows = [(*r, file, "20220815", i + 2, TS) for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, f"{cols}, {LINEAGE}")


def tables(spark):
    usa = _df(spark, "unique_id string, member_name string, tier_type string, date_of_birth string, "
                     "date_of_enrollment string, date_of_flight string", [
        ("1", "Ana Ruiz", "", "NULL", "2022-05-11", "2022-08-01"),
        ("2", "Ben Ode", "gld", "1998-03-01", "2021-13-13", "2022-01-05"),
        ("3", "Cai Lun", "SLV", "1998-01-01", "2022-03-12", "2022-03-20"),
    ], "landing/usa/20220815/usa.csv")
    aus = _df(spark, "id string, name string, tier_code string, enrollment_date string, flight_date string", [
        ("1", "Ana Ruiz", "PLT", "6152022", "8202022"),
        ("2", "Ben Ode", "SLV", "1052022", "1152022"),
        ("3", "Cai Lun", "GLD", "12282021", "12302021"),
    ], "landing/aus/20220815/aus.csv")
    ind = _df(spark, "id string, name string, dob string, tier_code string, enrollment_date string, "
                     "individual_or_corporate string, flight_date string", [
        ("1", "Ana Ruiz", "1/1/1999", "SLV", "1/1/2022", "I", "6/15/2022"),
        ("2", "Ben Ode", "3/1/1982", "GLD", "3/5/2022", "C", "3/10/2022"),
        ("3", "Cai Lun", "2/1/1952", "GLD", "2/20/2022", "I", "2/25/2022"),
    ], "landing/ind/20220815/ind.csv")
    return {"usa": usa, "aus": aus, "ind": ind}


def test_sample_feeds_end_to_end(spark):
    staged = staging.stage_all(tables(spark), AS_OF)
    valid, rejected = quality.split_valid_rejected(staged, AS_OF)
    assert valid.count() + rejected.count() == 9
    reasons = {(r["layout"], r["member_id"]): r for r in quality.with_flags(staged, AS_OF).collect()}
    assert reasons[("usa", "1")]["dq_invalid_tier"] and reasons[("usa", "2")]["dq_enrollment_missing"]

    current = {r["member_id"]: r for r in ranking.latest_valid_record(quality.eligible(staged, AS_OF)).collect()}
    assert {k: (v["country"], v["tier_code"]) for k, v in current.items()} == {
        "1": ("AUS", "PLT"), "2": ("IND", "GLD"), "3": ("USA", "SLV")}
    assert current["3"]["age"] == 24 and current["3"]["stale_member"] is True
    assert current["1"]["age"] is None and current["1"]["stale_member"] is False
    assert current["2"]["age"] == 40

    docs = spark.createDataFrame([
        ("1", "20220801", [("T1", "20220720", "Air", 12000, "COMPLETED"), ("T2", "20220725", "Hotel", 5000, "pending")],
         "landing/redemptions/20220815/r.json", "20220815", 1, TS),
        ("2", "20220802", [("T3", "20220728", "Air", 2500, "COMPLETED")],
         "landing/redemptions/20220815/r.json", "20220815", 2, TS),
    ], f"member_id string, feed_date string, redemptions array<struct<txn_id:string,txn_date:string,"
       f"partner:string,miles_redeemed:bigint,status:string>>, {LINEAGE}")
    lines = spark.createDataFrame([], "source_file string, line_no bigint, ingestion_ts timestamp_ntz, value string")
    fact = redemptions.fact_rows(docs, lines)
    empty_dim = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
        ("member_id", "string"), ("member_name", "string"), ("enrollment_date", "date"), ("flight_date", "date"),
        ("tier_code", "string"), ("agent_name", "string"), ("state", "string"), ("country", "string"),
        ("post_code", "bigint"), ("dob", "date"), ("active_member", "string"), ("age", "bigint"),
        ("stale_member", "boolean"), ("updated_ts", "timestamp_ntz")]))
    dim = dimension.upsert(empty_dim, ranking.latest_valid_record(quality.eligible(staged, AS_OF)),
                           dt.datetime(2022, 8, 15))
    got = [tuple(r) for r in reports.miles_by_country_tier(dim, fact).collect()]
    assert got == [("AUS", "PLT", 1, 17000), ("IND", "GLD", 1, 2500)]
    assert redemptions.orphans(fact, dim).count() == 0
