"""What the loads leave in each layer after reruns, corrections, restarts and
repeated loads into a named warehouse."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tierline.operators import redemptions
from tierline.plans import incremental, jobs, queries, warehouse
from tierline.plans.inputs import Inputs
from tierline.sinks import writes
from tierline.sinks.tables import create_layer_tables
from tierline.sinks.workspace import run_folder


@pytest.fixture(scope="module")
def batches(spark, sf0001):
    """The two batches with most redemption rows."""
    counts = Inputs(spark, sf0001).flat_docs().groupBy("batch_id").count()
    return sorted(r[0] for r in counts.orderBy(F.desc("count"), "batch_id").limit(2).collect())


def test_rerun_replaces_quarantine_too(spark, sf0001):
    rejected = queries.quarantine_members(spark, sf0001)
    batch = rejected.agg(F.max("batch_id")).first()[0]
    root = run_folder(spark, "test_rerun")
    jobs.idempotent_member_batch_rerun(spark, sf0001, batch=batch, root=root)
    stored = spark.read.schema(rejected.schema).parquet(f"{root}/member_rejects")
    assert rows_of_spark(stored.select("source_file", "line_no", "rejection_reason")) == rows_of_spark(rejected.select("source_file", "line_no", "rejection_reason"))

    inp = Inputs(spark, sf0001)
    jobs.correct_batch(spark, inp, batch, inp.rebuilt(), root)
    left = spark.read.schema(rejected.schema).parquet(f"{root}/member_rejects")
    assert left.count() == rejected.where(F.col("batch_id") != batch).count() < rejected.count()


def test_repeats_of_earlier_batches_are_quarantined(spark):
    columns = "txn_id string, ingestion_ts timestamp_ntz, source_file string, line_no long, pos int, row_id long"
    row = lambda txn, line: (txn, None, "f", line, 0, line)
    first = spark.createDataFrame([row("a", 1), row("a", 2), row("b", 3), row(None, 4)], columns)
    later = spark.createDataFrame([row("a", 5), row("c", 6), row("c", 7), row(None, 8)], columns)
    found = redemptions.first_copy_flag(later, redemptions.first_copies(first))
    assert sorted((r.line_no, r.is_first_copy) for r in found.collect()) == [(5, False), (6, True), (7, False), (8, None)]


def test_daily_batches_keep_ids_of_both(spark, sf0001, batches):
    inp, root = Inputs(spark, sf0001), run_folder(spark, "test_days")
    for batch in batches:
        jobs.run_daily_batch(spark, inp, batch, root)
    flat = inp.flat_docs().where(F.col("batch_id").isin(batches))
    stored = spark.read.schema(jobs.FIRST_COPY_SCHEMA).parquet(f"{root}/redemption_ids")
    assert stored.select("txn_id").distinct().count() == flat.where("txn_id is not null").select("txn_id").distinct().count()


def test_restart_after_a_stop_leaves_no_duplicates(spark, sf001):
    inp, root = Inputs(spark, sf001), run_folder(spark, "test_stopped")
    ledger = incremental.Ledger(spark, f"{root}/load_log")
    ledger.seed(inp.table("load_log"))
    pending = incremental.pending_files(inp, ledger.attempts())
    state = incremental.VersionedTable(spark, f"{root}/dim_state", bucket_key="member_id")
    incremental.apply_files(spark, inp, pending, root, "stopped", state)  # stops before its success is recorded
    incremental.run_incremental(spark, inp, ledger, root)
    keys = ("source_file", "line_no", "ingestion_ts")
    for layer, rows in (("stg_member", inp.staged()), ("fact", inp.fact())):
        want = rows.join(incremental.pending_files(inp, inp.table("load_log")), "source_file", "left_semi").select(*keys)
        assert rows_of_spark(incremental.committed_rows(spark, ledger, root, layer).select(*keys)) == rows_of_spark(want)


def test_named_warehouse_lasts_and_resets(spark, sf0001):
    name, root = f"wh_{uuid.uuid4().hex[:8]}", run_folder(spark, "test_warehouse")
    once = rows_of_spark(warehouse.warehouse_load(spark, sf0001, database=name, root=root))
    sizes = [spark.table(f"{name}.{t}").count() for t in ("stg_member", "fact_redemption", "enriched_redemptions", "table_usa")]
    assert all(sizes) and once == rows_of_spark(warehouse.warehouse_load(spark, sf0001))
    again = warehouse.warehouse_load(spark, sf0001, database=name, root=root)
    assert again.count() == len(once)
    assert sizes == [spark.table(f"{name}.{t}").count() for t in ("stg_member", "fact_redemption", "enriched_redemptions", "table_usa")]
    create_layer_tables(spark, root, database=name, reset=True)
    assert spark.table(f"{name}.dim_member_current").isEmpty() and spark.table(f"{name}.table_usa").isEmpty()


def test_loads_of_single_batches_keep_what_others_staged(spark, sf0001):
    formal = spark.read.parquet(f"{sf0001}/members_formal.parquet")
    batches = [r[0] for r in formal.select("load_batch_id").distinct().orderBy("load_batch_id").limit(2).collect()]
    name, root = f"wh_{uuid.uuid4().hex[:8]}", run_folder(spark, "test_batches")
    for batch in (*batches, batches[1]):
        folder = run_folder(spark, "test_batch_feed")
        formal.where(F.col("load_batch_id") == batch).write.parquet(f"{folder}/members_formal.parquet")
        for table in ("member_current", "redemption_json"):
            spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        warehouse.warehouse_load(spark, folder, database=name, root=root)
    want = formal.where(F.col("load_batch_id").isin(batches)).select("source_file", "line_no")
    assert rows_of_spark(spark.table(f"{name}.stg_member").select("source_file", "line_no")) == rows_of_spark(want)


def test_full_refresh_stores_aside_only_what_later_steps_need(spark, sf0001, monkeypatch):
    stored, materialize = {}, writes.materialize

    def noted(rows, path):
        stored[path.split("/")[-2]] = set(rows.columns)
        return materialize(rows, path)

    monkeypatch.setattr(writes, "materialize", noted)
    warehouse.warehouse_full_refresh(spark, sf0001)
    assert not any("raw_record" in columns for columns in stored.values())
    assert not stored["redemptions_judged"] & {"source_file", "line_no", "pos", "row_id"}


def test_full_refresh_replaces_everything_and_repeats(spark, sf0001):
    name, root = f"wh_{uuid.uuid4().hex[:8]}", run_folder(spark, "test_refresh")
    warehouse.warehouse_load(spark, sf0001, database=name, root=root)
    first = {r.object_name: r.rows for r in warehouse.warehouse_full_refresh(spark, sf0001, database=name, root=root).collect()}
    again = {r.object_name: r.rows for r in warehouse.warehouse_full_refresh(spark, sf0001, database=name, root=root).collect()}
    assert first == again and all(first.values())
    assert first["raw_member_feed"] == first["stg_member"] == queries.stage_all_members(spark, sf0001).count()
    assert first["dim_member_current"] == queries.latest_valid_record(spark, sf0001).count()
    assert first["dq_member_reject"] == queries.quarantine_members(spark, sf0001).count()
    inp = Inputs(spark, sf0001)
    assert first["fact_redemption"] + first["dq_redemption_reject"] == inp.flat_docs().count() + redemptions.flatten_variant(inp.table("redemption_json")).count()

    # Raw records can be queried by path, and inserts may leave out the load time.
    spark.sql(f"INSERT INTO {name}.fact_redemption (member_id, txn_id, feed_date) VALUES ('1', 'new', DATE '2024-01-01')")
    assert spark.sql(f"SELECT ingestion_ts FROM {name}.fact_redemption WHERE txn_id = 'new'").first()[0] is not None
    named = spark.sql(f"SELECT raw_record:unique_id::string AS id FROM {name}.raw_member_feed WHERE layout = 'usa'")
    assert rows_of_spark(named) == rows_of_spark(spark.read.parquet(f"{sf0001}/members_usa.parquet").select("unique_id"))
