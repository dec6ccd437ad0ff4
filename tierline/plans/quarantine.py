"""The redemption fact and its reject table: loading both from a judged feed,
releasing rejects whose member has arrived since, and settling transactions whose
status the feed reports anew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.derive import ts_literal
from tierline.operators import redemptions
from tierline.operators.skew import join_spreading_hot_keys
from tierline.plans.inputs import DEFAULT_AS_OF, DEFAULT_RUN_TS, Inputs
from tierline.sinks import writes
from tierline.sinks.workspace import run_folder

FACT_SCHEMA = (
    "member_id string, txn_id string, txn_date date, partner string, miles_redeemed bigint, status string, "
    "source_file string, line_no bigint, ingestion_ts timestamp_ntz, feed_date date"
)
REJECT_SCHEMA = (
    "member_id string, feed_date date, txn_id string, txn_date date, partner string, miles_redeemed bigint, "
    "status string, source_file string, line_no bigint, ingestion_ts timestamp_ntz, pos int, rejection_reason string, "
    "rejected_ts timestamp_ntz, batch_id string"
)

ROW_COLUMNS = (*redemptions.TXN_COLUMNS, "source_file", "line_no", "ingestion_ts")


def fact(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(f"{root}/fact_redemption")


def rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{root}/redemption_rejects")


def load(flat: DataFrame, dim: DataFrame, root: str, run_ts) -> None:
    """Judge flattened rows and write accepted ones to the fact (by feed date),
    rejected ones with reasons and time to the reject table (by batch) under
    ``root``.  Only the dates and batches present are replaced."""
    spark = flat.sparkSession
    # The judging reads the rows several times, the two writes its result twice.
    rows = writes.materialize(redemptions.numbered(flat), run_folder(spark, "redemption_rows"))
    judged = writes.materialize(redemptions.quarantine(rows, dim).drop("row_id"), run_folder(spark, "redemptions_judged"))
    accepted = judged.where(F.col("rejection_reason").isNull())
    writes.replace_partitions(accepted.drop("rejection_reason", "batch_id", "pos"), f"{root}/fact_redemption", "feed_date")
    rejected = judged.where(F.col("rejection_reason").isNotNull()).withColumn("rejected_ts", ts_literal(run_ts))
    writes.replace_partitions(rejected, f"{root}/redemption_rejects", "batch_id")


def release_orphans(spark: SparkSession, root: str, dim: DataFrame) -> DataFrame:
    """Move rejected rows whose only fault was an unknown member, and whose
    member is in ``dim`` now, from the reject table to the fact.  Returns them.

    Rows are added to the fact first, and only those that it lacks; then they
    leave the reject table.  A run that stops anywhere between can be repeated:
    it finds the same rows again and does what is left.  After a complete run
    another one releases nothing.
    """
    waiting = rejects(spark, root).where(F.col("rejection_reason") == "orphan_member")
    found = join_spreading_hot_keys(waiting, dim.select("member_id"), "member_id", "left_semi").select(*waiting.columns)
    # Kept apart, as both tables change below.
    released = writes.materialize(found, run_folder(spark, "released_redemptions"))
    # These rows were first copies of their transaction, so its id names them.
    new = released.join(fact(spark, root).select("txn_id"), "txn_id", "left_anti")
    writes.append_by_name(new, f"{root}/fact_redemption", [c.split()[0] for c in FACT_SCHEMA.split(", ")], "feed_date")

    batches = [r[0] for r in released.select("batch_id").distinct().collect()]
    stored = rejects(spark, root).where(F.col("batch_id").isin(batches))
    waiting = F.col("rejection_reason") == "orphan_member"
    left = stored.where(~waiting).unionByName(stored.where(waiting).join(released.select("txn_id"), "txn_id", "left_anti"))
    writes.rewrite_partitions(left, f"{root}/redemption_rejects", "batch_id", batches)
    return released.select(*ROW_COLUMNS)


def settle(spark: SparkSession, root: str) -> DataFrame:
    """Give the fact's transactions their final status.

    A feed reports a changed status by sending the transaction again.  Such a
    copy lies in the reject table with no fault but being a copy.  The last one
    that says completed or cancelled counts; all other values of the fact stay.
    Returns the changed transactions with the report that decided.  Only dates
    with changes are rewritten, and another run changes nothing.
    """
    final = F.col("status").isin("COMPLETED", "CANCELLED")
    reports = rejects(spark, root).where((F.col("rejection_reason") == "duplicate_txn_id") & final)
    last = reports.groupBy("txn_id").agg(F.max(F.struct(*redemptions.COPY_ORDER, "status")).alias("last"))
    stored = fact(spark, root)
    found = stored.join(last, "txn_id").where(F.col("status") != F.col("last.status")).select(
        "txn_id", "member_id", F.col("status").alias("old_status"), F.col("last.status").alias("new_status"),
        "last.source_file", "last.line_no", "last.ingestion_ts", "feed_date",
    )
    changes = writes.materialize(found, run_folder(spark, "settled_redemptions"))
    dates = [r[0] for r in changes.select("feed_date").distinct().collect()]
    settled = stored.where(F.col("feed_date").isin(dates)).join(changes.select("txn_id", "new_status"), "txn_id", "left")
    settled = settled.withColumn("status", F.coalesce("new_status", "status")).select(*stored.columns)
    writes.rewrite_partitions(settled, f"{root}/fact_redemption", "feed_date", dates)
    return changes.drop("feed_date")


def quarantine_redemptions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every flattened transaction accepted or rejected with all broken rules,
    written to the fact and the reject table and returned read back."""
    inp = Inputs(spark, folder, as_of=as_of, run_ts=run_ts)
    root = run_folder(spark, "quarantine_redemptions")
    load(inp.flat_docs(), inp.current(), root, run_ts)
    accepted = fact(spark, root).withColumn("rejection_reason", F.lit(None).cast("string"))
    cols = (*ROW_COLUMNS, "rejection_reason")
    return accepted.select(*cols).unionByName(rejects(spark, root).select(*cols))


def release_orphan_redemptions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Redemptions that came before their member: rejected while only the stored
    members were known, released once the member feeds are loaded."""
    inp = Inputs(spark, folder, as_of=as_of, run_ts=run_ts)
    root = run_folder(spark, "release_orphan_redemptions")
    load(inp.flat_docs(), inp.table("member_current"), root, run_ts)
    released = release_orphans(spark, root, inp.current())
    return released.select(
        "txn_id", "member_id", "feed_date", "txn_date", "partner", "miles_redeemed", "status",
        "source_file", "line_no", "ingestion_ts",
    )


def settle_redemptions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Loaded redemptions whose status a later copy settles, with the old and
    the new status, written to the fact."""
    inp = Inputs(spark, folder, as_of=as_of, run_ts=run_ts)
    root = run_folder(spark, "settle_redemptions")
    load(inp.flat_docs(), inp.current(), root, run_ts)
    return settle(spark, root)
