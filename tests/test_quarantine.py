"""Releasing quarantined redemptions, also after a run that stopped half way."""

import pytest

from tests.compare import rows_of_spark
from tierline.operators import redemptions
from tierline.plans import quarantine
from tierline.plans.inputs import Inputs
from tierline.sinks import writes
from tierline.sinks.workspace import run_folder


@pytest.fixture(scope="module")
def inp(spark, sf001):
    return Inputs(spark, sf001)


def _loaded(spark, inp):
    root = run_folder(spark, "test_release")
    quarantine.load(inp.flat_docs(), inp.table("member_current"), root, inp.run_ts)
    return root


def test_released_rows_move_to_the_fact_once(spark, sf001, inp):
    root = _loaded(spark, inp)
    accepted, rejected = quarantine.fact(spark, root).count(), quarantine.rejects(spark, root).count()
    released = quarantine.release_orphans(spark, root, inp.current())
    assert released.count() > 0
    assert quarantine.release_orphans(spark, root, inp.current()).isEmpty()
    assert quarantine.fact(spark, root).count() == accepted + released.count()
    assert quarantine.rejects(spark, root).count() == rejected - released.count()
    # What was accepted at first and later is what one load with all members accepts.
    at_once = quarantine.quarantine_redemptions(spark, sf001)
    assert rows_of_spark(quarantine.fact(spark, root).select("txn_id", "line_no")) == rows_of_spark(at_once.where("rejection_reason is null").select("txn_id", "line_no"))


def test_a_stopped_release_can_be_repeated(spark, inp, monkeypatch):
    whole, stopped = _loaded(spark, inp), _loaded(spark, inp)
    released = quarantine.release_orphans(spark, whole, inp.current())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(writes, "rewrite_partitions", stop)
        with pytest.raises(RuntimeError):
            quarantine.release_orphans(spark, stopped, inp.current())
    assert rows_of_spark(quarantine.release_orphans(spark, stopped, inp.current())) == rows_of_spark(released)
    for table in (quarantine.fact, quarantine.rejects):
        assert rows_of_spark(table(spark, whole)) == rows_of_spark(table(spark, stopped))


def test_the_last_final_report_settles_a_transaction(spark):
    # Made-up transactions: b is reported pending again, c twice, d with another fault.
    rows = [("a", "PENDING", 5, 1), ("a", "CANCELLED", 5, 2), ("a", "COMPLETED", 5, 3), ("a", "PENDING", 5, 4), ("b", "PENDING", 5, 5), ("b", "PENDING", 5, 6),
            ("c", "COMPLETED", 5, 7), ("c", "COMPLETED", 5, 8), ("d", "PENDING", 5, 9), ("d", "COMPLETED", -5, 10), ("e", "PENDING", 5, 11)]
    flat = spark.createDataFrame(rows, "txn_id string, status string, miles_redeemed long, line_no long").selectExpr(
        "'1' member_id", "date'2024-01-01' + cast(line_no % 2 as int) feed_date", "txn_id", "date'2024-01-01' txn_date", "'p' partner", "miles_redeemed", "status",
        "'f' source_file", "line_no", "timestamp_ntz'2024-01-02 00:00:00' ingestion_ts", "'20240101' batch_id", "0 pos")
    root = run_folder(spark, "test_settle")
    quarantine.load(flat, spark.createDataFrame([("1",)], "member_id string"), root, "2024-07-01 00:00:00")
    before = quarantine.fact(spark, root).drop("status")
    kept = rows_of_spark(before)
    assert [tuple(r)[:6] for r in quarantine.settle(spark, root).collect()] == [("a", "1", "PENDING", "COMPLETED", "f", 3)]
    assert {r.txn_id: r.status for r in quarantine.fact(spark, root).collect()} == {"a": "COMPLETED", "b": "PENDING", "c": "COMPLETED", "d": "PENDING", "e": "PENDING"}
    assert rows_of_spark(quarantine.fact(spark, root).drop("status")) == kept
    assert quarantine.settle(spark, root).isEmpty()


def test_partitions_left_without_rows_are_emptied(spark):
    path = run_folder(spark, "test_rewrite")
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "k int, part string")
    writes.replace_partitions(rows, path, "part")
    stored = spark.read.schema(rows.schema).parquet(path)
    writes.rewrite_partitions(stored.where("k = 2"), path, "part", ["a", "b"])
    assert sorted(map(tuple, spark.read.schema(rows.schema).parquet(path).collect())) == [(2, "a"), (4, "c")]


def test_judging_shuffles_whole_rows_once(spark, inp):
    rows = writes.materialize(redemptions.numbered(inp.flat_docs()), run_folder(spark, "test_judging"))
    adaptive, broadcast = (spark.conf.get(f"spark.sql.{x}") for x in ("adaptive.enabled", "autoBroadcastJoinThreshold"))
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = redemptions.quarantine(rows, inp.table("member_current"))._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)

    def whole_shuffles(node):
        children = node.children()
        own = node.nodeName() == "Exchange" and "miles_redeemed" in node.output().mkString(",")
        return own + sum(whole_shuffles(children.apply(i)) for i in range(children.size()))

    assert whole_shuffles(plan) == 1


def test_a_repeated_member_repeats_its_rows(spark, inp):
    rows = writes.materialize(redemptions.numbered(inp.flat_docs()).limit(500), run_folder(spark, "test_repeated"))
    members = inp.table("member_current").select("member_id")
    once = redemptions.quarantine(rows, members)
    twice = redemptions.quarantine(rows, members.union(members))
    known = rows.join(members, "member_id", "left_semi").count()
    assert 0 < known and once.count() == rows.count() and twice.count() == rows.count() + known
