"""Laws of the composed jobs at sf0.01: reruns change nothing, replays and
restarts reach the rebuild, splits keep every row."""

import pytest
from pyspark.sql import functions as F

from tierline.operators import dimension
from tierline.plans import incremental, jobs, quarantine, queries as Q
from tierline.plans.inputs import Inputs
from tests.compare import rows_of_spark


def same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


@pytest.fixture(scope="module")
def some_batch(spark, sf001):
    """A batch that has member rows and fact rows at this scale."""
    inp = Inputs(spark, sf001)
    member_batches = {r[0] for r in inp.staged().select("batch_id").distinct().collect()}
    fact_batches = {r[0] for r in inp.fact().select("batch_id").distinct().collect()}
    return sorted(member_batches & fact_batches)[len(member_batches & fact_batches) // 2]


def test_member_country_job_one_valid_row_per_member(spark, sf001):
    out = jobs.member_country_job(spark, sf001, "USA")
    valid = out.where(~F.col("rejected"))
    assert valid.count() == valid.select("member_id").distinct().count()
    rejected = out.where(F.col("rejected"))
    flagged = Q.split_valid_rejected(spark, sf001).where((F.col("layout") == "usa") & (F.col("side") == "rejected"))
    assert rejected.count() == flagged.count()
    assert rejected.where(F.col("reasons").isNull()).count() == 0


def test_member_country_job_refuses_unknown_country(spark, sf001):
    with pytest.raises(ValueError):
        jobs.member_country_job(spark, sf001, "GBR")


def test_all_countries_valid_rows_are_latest_valid_record(spark, sf001):
    out = jobs.all_countries_member_load(spark, sf001)
    cols = ["member_id", "layout", "source_file", "line_no", "ingestion_ts"]
    same(out.where(~F.col("rejected")).select(*cols), Q.latest_valid_record(spark, sf001).select(*cols))


def test_member_batch_rerun_changes_nothing(spark, sf001, some_batch):
    rerun = jobs.idempotent_member_batch_rerun(spark, sf001, batch=some_batch)
    same(rerun, Q.stage_all_members(spark, sf001).select(*rerun.columns))


def test_redemption_batch_rerun_changes_nothing(spark, sf001, some_batch):
    same(jobs.idempotent_redemption_rerun(spark, sf001, batch=some_batch), Q.load_redemption_fact(spark, sf001))


def test_append_staging_keeps_only_appended_batches(spark, sf001, some_batch):
    out = jobs.append_member_staging(spark, sf001, batches=(some_batch,))
    want = Q.stage_all_members(spark, sf001).where(F.col("batch_id") == some_batch).select(*out.columns)
    same(out, want)


def test_append_fact_defaults_load_time(spark, sf001, some_batch):
    out = jobs.append_redemption_fact(spark, sf001, batch=some_batch)
    assert out.count() > 0
    assert out.where(F.col("ingestion_ts") != F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")).count() == 0


def test_write_redemptions_replaces_only_written_dates(spark, sf001):
    out = jobs.write_redemptions_by_feed_date(spark, sf001, feed_date="2024-03-01")
    flat = Q.flatten_redemptions_outer(spark, sf001)
    day = F.col("feed_date") == F.to_date(F.lit("2024-03-01"))
    other = flat.where(~day | F.col("feed_date").isNull())
    rewritten = flat.where(day).withColumn("status", F.lit(None).cast("string"))
    same(out, other.unionByName(rewritten))


def test_members_by_country_snapshot_holds_only_second_write(spark, sf001):
    same(jobs.write_members_by_country(spark, sf001), Q.upsert_current_members(spark, sf001))


def test_replay_reaches_rebuild_in_any_order(spark, sf001):
    inp = Inputs(spark, sf001)
    rebuilt = Q.rebuild_current_members(spark, sf001)
    same(jobs.daily_upsert_replay(spark, sf001), rebuilt)
    eligible = inp.eligible()
    batches = sorted(r[0] for r in eligible.select("batch_id").distinct().collect())
    state = dimension.state_from_current(inp.table("member_current"))
    shuffled = batches[1::2] + batches[::2][::-1] + batches[:3]  # out of order, some batches twice
    same(jobs.replay_batches(spark, state, eligible, shuffled, inp.as_of), rebuilt)


def test_replay_shuffles_as_often_for_many_batches_as_for_few(spark, sf0001, capsys):
    inp = Inputs(spark, sf0001)
    eligible = inp.eligible()
    batches = sorted(r[0] for r in eligible.select("batch_id").distinct().collect())
    state = dimension.state_from_current(inp.table("member_current"))
    shuffles = []
    for n in (1, len(batches)):
        jobs.replay_batches(spark, state, eligible, batches[:n], inp.as_of).explain()
        shuffles.append(capsys.readouterr().out.count("Exchange hashpartitioning"))
    assert len(batches) > 2 and shuffles[0] == shuffles[1] > 0


def test_correct_batch_equals_rebuild_without_it(spark, sf001, some_batch):
    inp = Inputs(spark, sf001)
    got = jobs.correct_batch_rerank(spark, sf001, batch=some_batch)
    want = dimension.rebuild(
        inp.table("member_current"), inp.eligible().where(F.col("batch_id") != some_batch), inp.as_of
    )
    same(got, want)


def test_quality_suite_counts_each_check(spark, sf001):
    got = {r["check_name"]: r["violations"] for r in jobs.quality_suite(spark, sf001).collect()}
    assert len(got) == 9
    assert got["missing_mandatory"] == Q.check_missing_mandatory(spark, sf001).collect()[0][0]
    assert got["invalid_tier"] == Q.check_invalid_tier(spark, sf001).count()
    assert got["orphan_redemptions"] == Q.check_orphan_redemptions(spark, sf001).count()
    assert got["unknown_statuses"] == Q.check_unknown_statuses(spark, sf001).count()


def test_batch_metrics_laws(spark, sf001, some_batch):
    row = jobs.batch_metrics(spark, sf001, batch=some_batch).collect()[0]
    assert row["valid_rows"] + row["rejected_rows"] == row["input_rows"] > 0
    counts = jobs.batch_country_counts(spark, sf001).where(F.col("batch_id") == some_batch)
    assert counts.agg(F.sum("rows")).collect()[0][0] == row["valid_rows"]
    empty = jobs.batch_metrics(spark, sf001, batch="19990101").collect()[0]
    assert all(empty[c] == 0 for c in empty.asDict() if c != "batch_id")


def test_enrich_plus_orphans_is_the_fact(spark, sf001):
    enriched = Q.enrich_redemptions(spark, sf001).count()
    orphans = Q.check_orphan_redemptions(spark, sf001).count()
    assert enriched + orphans == Q.load_redemption_fact(spark, sf001).count()


def test_incremental_second_run_does_nothing(spark, sf001):
    from tierline.sinks.workspace import run_folder

    inp = Inputs(spark, sf001)
    root = run_folder(spark, "test_incremental")
    ledger = incremental.Ledger(spark, f"{root}/load_log")
    ledger.seed(inp.table("load_log"))
    first = incremental.run_incremental(spark, inp, ledger, root)
    same(first.select("source_file"), incremental.pending_feed_files(spark, sf001).select("source_file"))
    assert incremental.run_incremental(spark, inp, ledger, root).count() == 0


def test_restart_from_scratch_reaches_rebuild(spark, sf001):
    """With an empty ledger every file is pending; one run applies all of them."""
    from tierline.sinks.workspace import run_folder

    inp = Inputs(spark, sf001)
    root = run_folder(spark, "test_restart")
    ledger = incremental.Ledger(spark, f"{root}/load_log")
    ledger.seed(inp.table("load_log").limit(0))
    incremental.run_incremental(spark, inp, ledger, root)
    same(incremental.current_state(spark, root, inp.as_of), Q.rebuild_current_members(spark, sf001))


def test_enforce_table_contract_counts(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.enforce_table_contract(spark, sf001).collect()}
    assert len(got) == 8
    fact = Q.load_redemption_fact(spark, sf001)
    assert got[("fact_redemption", "not_null_member_id")] == fact.where(F.col("member_id").isNull()).count()
    assert got[("fact_redemption", "primary_key_txn_id")] == fact.count() - fact.select("txn_id").distinct().count()
    assert got[("dim_member_current", "primary_key_member_id")] == 0


def test_route_countries_uses_code_table(spark, sf001):
    got = {r[0]: r[1] for r in jobs.route_countries(spark, sf001).collect()}
    assert set(got) == {"USA", "AUS", "IND", "GBR", "SGP", "NZL"}
    dim = Q.upsert_current_members(spark, sf001)
    assert got["GBR"] == dim.where(F.col("country") == "GBR").count()


def test_country_views_one_view_per_member(spark, sf001):
    out = jobs.country_views(spark, sf001)
    assert out.count() == out.select("member_id").distinct().count()
    assert {r[0] for r in out.select("country").distinct().collect()} <= {"IND", "USA", "AUS"}


def test_land_raw_members_round_trip(spark, sf001):
    out = jobs.land_raw_members(spark, sf001)
    usa = out.where(F.col("layout") == "usa").select(
        "source_file", "line_no", F.from_json("raw_record", "unique_id string, member_name string").alias("r")
    ).select("source_file", "line_no", "r.unique_id", "r.member_name")
    table = spark.read.parquet(f"{sf001}/members_usa.parquet").select("source_file", "line_no", "unique_id", "member_name")
    same(usa, table)


def test_redemption_flatten_job_round_trip(spark, sf001):
    same(jobs.redemption_flatten_job(spark, sf001), Q.flatten_redemptions_outer(spark, sf001))


def test_approx_heavy_members_within_bounds(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/redemption_docs.parquet")
    n = docs.count()
    exact = {r[0]: r[1] for r in docs.select(F.nullif(F.trim("member_id"), F.lit("")).alias("m"))
             .where("m IS NOT NULL").groupBy("m").count().collect()}
    got = {r[0]: r[1] for r in Q.approx_member_key_skew(spark, sf001).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
    for m, est in got.items():
        assert exact[m] >= 0.005 * n
        assert abs(est - exact[m]) <= 0.001 * n


def test_approx_redeeming_members_within_error(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in Q.miles_by_country_tier(spark, sf001).collect()}
    got = {(r[0], r[1]): r[2] for r in Q.approx_redeeming_members(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v <= 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_daily_batch_rerun_leaves_tables_as_after_one_run(spark, sf001, some_batch):
    from tierline.sinks.workspace import run_folder

    inp = Inputs(spark, sf001)
    root = run_folder(spark, "test_daily")
    first = jobs.run_daily_batch(spark, inp, some_batch, root).collect()
    layers = ["raw_landing", "stg_member", "member_rejects", "fact_redemption", "redemption_rejects"]
    snap = {l: rows_of_spark(spark.read.parquet(f"{root}/{l}")) for l in layers}
    dim1 = rows_of_spark(spark.read.parquet(jobs.VersionedTable(spark, f"{root}/dim_state").current_path()))
    second = jobs.run_daily_batch(spark, inp, some_batch, root).collect()
    assert first == second
    assert first[0].asDict() == jobs.batch_metrics(spark, sf001, batch=some_batch).collect()[0].asDict()
    for l in layers:
        assert rows_of_spark(spark.read.parquet(f"{root}/{l}")) == snap[l], l
    assert rows_of_spark(spark.read.parquet(jobs.VersionedTable(spark, f"{root}/dim_state").current_path())) == dim1


def test_quarantine_members_rows_and_payloads(spark, sf001):
    out = Q.quarantine_members(spark, sf001)
    rejected = Q.split_valid_rejected(spark, sf001).where(F.col("side") == "rejected")
    assert out.count() == rejected.count()
    assert out.where(F.col("rejection_reason").isNull() | F.col("raw_payload").isNull()).count() == 0
    aus = out.where(F.col("layout") == "aus").select(
        "source_file", "line_no", F.from_json("raw_payload", "id string, enrollment_date string").alias("r")
    ).select("source_file", "line_no", "r.id", "r.enrollment_date")
    table = spark.read.parquet(f"{sf001}/members_aus.parquet").select("source_file", "line_no", "id", "enrollment_date")
    assert aus.exceptAll(table).count() == 0


def test_quarantine_redemptions_writes_both_sides(spark, sf001):
    got = quarantine.quarantine_redemptions(spark, sf001)
    assert got.count() == Q.flatten_redemptions_outer(spark, sf001).count()
    reasons = {r[0] for r in got.select(F.explode(F.split("rejection_reason", ","))).collect()}
    assert reasons <= {"missing_txn_id", "missing_member_id", "missing_feed_date", "invalid_miles", "bad_status",
                       "orphan_member", "duplicate_txn_id"}
