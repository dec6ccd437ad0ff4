"""Incremental loading driven by a load ledger.

The ledger is the table of load attempts (``load_log``): one row per attempt
at a landed file, with its status.  A file counts as applied once it has a
SUCCEEDED attempt.  Each run:

1. finds the pending files (no SUCCEEDED attempt),
2. stages, flags and quarantines their member rows and flattens their
   redemptions, writing everything under a folder named for the run,
3. merges the new eligible member records into the dimension state with the
   recency guard and publishes a new state version,
4. only then records a SUCCEEDED attempt per processed file.

Readers take staging and fact rows only from runs the ledger marks as
committed, so a run that stopped half way leaves nothing visible, and its
files are simply processed again by the next run.  Because the guarded merge
is idempotent and independent of order, a state that already holds part of a
stopped run reaches the same dimension as a full rebuild.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.derive import folder_batch, folder_feed, ts_literal
from tierline.operators import dimension, quality, ranking, redemptions, staging
from tierline.plans.inputs import DEFAULT_AS_OF, DEFAULT_RUN_TS, Inputs
from tierline.sinks.versioned import VersionedTable
from tierline.sinks.workspace import run_folder
from tierline.sinks.writes import path_exists

FEED_TABLES = {
    "usa": "members_usa",
    "aus": "members_aus",
    "ind": "members_ind",
    "formal": "members_formal",
    "redemptions": "redemption_docs",
    "partner_api": "redemption_json",
}

LEDGER_SCHEMA = (
    "attempt_id bigint, source_file string, feed string, load_batch_id string, status string, "
    "started_ts timestamp_ntz, finished_ts timestamp_ntz, run_id string"
)


def feed_files(inp: Inputs) -> DataFrame:
    """Every landed file with its feed, batch folder and row count (copies and
    re-deliveries included)."""
    parts = [inp.table(t).select("source_file") for t in FEED_TABLES.values()]
    files = reduce(DataFrame.unionByName, parts).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return files.select(
        "source_file", folder_feed("source_file").alias("feed"), folder_batch("source_file").alias("batch_id"), "rows"
    )


def pending_files(inp: Inputs, attempts: DataFrame) -> DataFrame:
    """Landed files without a SUCCEEDED attempt, with the status of their
    latest attempt (greatest started_ts, then attempt_id)."""
    done = attempts.where(F.col("status") == "SUCCEEDED").select("source_file")
    last = ranking.top_per_key(
        attempts, "source_file", [F.col("started_ts").desc_nulls_last(), F.col("attempt_id").desc_nulls_last()]
    ).select("source_file", F.col("status").alias("last_status"))
    return (
        feed_files(inp).join(done, "source_file", "left_anti").join(last, "source_file", "left")
        .select("source_file", "feed", "batch_id", "last_status", "rows")
    )


def pending_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with no successful load attempt in the landed load log."""
    inp = Inputs(spark, folder)
    return pending_files(inp, inp.table("load_log"))


class Ledger:
    """Load attempts kept as an append-only Parquet folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def seed(self, attempts: DataFrame) -> None:
        """Start the ledger from an existing attempt table (if not started)."""
        if not self.exists():
            cols = [c.strip().split(" ")[0] for c in LEDGER_SCHEMA.split(",")]
            src = attempts.withColumn("run_id", F.lit(None).cast("string")) if "run_id" not in attempts.columns else attempts
            src.select(*cols).write.mode("append").parquet(self.path)

    def attempts(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def committed_runs(self) -> DataFrame:
        """``run_id`` of every run that recorded its success."""
        return self.attempts().where((F.col("status") == "SUCCEEDED") & F.col("run_id").isNotNull()).select("run_id").distinct()

    def record(self, files: DataFrame, status: str, run_id: str, run_ts) -> None:
        """Append one attempt per file.  Attempt ids continue after the largest
        recorded id; numbering the run's files is a window over the file list,
        which is bounded by the number of files, not rows."""
        base = self.attempts().agg(F.max("attempt_id")).collect()[0][0] or 0
        ts = ts_literal(run_ts)
        rows = files.select(
            (F.lit(base) + F.row_number().over(Window.orderBy("source_file"))).cast("bigint").alias("attempt_id"),
            "source_file", "feed", F.col("batch_id").alias("load_batch_id"), F.lit(status).alias("status"),
            ts.alias("started_ts"), ts.alias("finished_ts"), F.lit(run_id).alias("run_id"),
        )
        rows.write.mode("append").parquet(self.path)


def rows_of_files(inp: Inputs, table: str, files: DataFrame) -> DataFrame:
    """A feed table's rows from ``files``.  Their first and last name are given
    to the scan as plain values: paths hold the date, so it skips the history."""
    rows, keys = inp.table(table), files.select("source_file")
    first, last = rows.select("source_file").join(keys, "source_file", "left_semi").agg(F.min("source_file"), F.max("source_file")).first()
    return rows.where(F.col("source_file").between(first, last)).join(keys, "source_file", "left_semi")


def apply_files(spark: SparkSession, inp: Inputs, files: DataFrame, root: str, run_id: str,
                state: VersionedTable) -> DataFrame:
    """Stage all member rows, quarantine the flagged ones, merge the others and
    flatten the redemption rows of ``files`` under ``root``/<layer>/run_id=<run_id>; publish the
    merged dimension state.  Returns ``files``."""
    member_parts = []
    for layout, table in FEED_TABLES.items():
        if table.startswith("members_"):
            member_parts.append(staging.stage_layout(rows_of_files(inp, table, files), layout, inp.as_of, keep_raw=True))
    staged = reduce(DataFrame.unionByName, member_parts)
    flagged = quality.with_flags(staged, inp.as_of)
    flagged.drop("raw_record", *[c for c in flagged.columns if c.startswith("dq_")]) \
        .write.mode("overwrite").parquet(f"{root}/stg_member/run_id={run_id}")
    flagged.where(quality.any_flag()).select(
        "layout", "source_file", "line_no", "ingestion_ts", "batch_id", "member_id",
        quality.reasons().alias("rejection_reason"), F.col("raw_record").alias("raw_payload"),
    ).write.mode("overwrite").parquet(f"{root}/member_rejects/run_id={run_id}")

    docs, lines = (rows_of_files(inp, t, files) for t in ("redemption_docs", "redemption_json"))
    redemptions.fact_rows(docs, lines).write.mode("overwrite").parquet(f"{root}/fact/run_id={run_id}")

    new_rows = spark.read.parquet(f"{root}/stg_member/run_id={run_id}")
    cands = dimension.candidates_from_staged(quality.eligible(new_rows, inp.as_of))
    previous = state.read() if state.current_path() else dimension.state_from_current(inp.table("member_current"))
    state.publish(dimension.merge_guarded(previous, cands))
    return files


def run_incremental(spark: SparkSession, inp: Inputs, ledger: Ledger, root: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Process every pending file once and record its success.  Returns one
    row per processed file: source_file, feed, batch_id, rows_read."""
    run_id = f"run-{uuid.uuid4().hex[:12]}"  # never read back as a number
    pending = pending_files(inp, ledger.attempts()).checkpoint(eager=True)
    if pending.isEmpty():
        return pending.select("source_file", "feed", "batch_id", F.col("rows").alias("rows_read"))
    state = VersionedTable(spark, f"{root}/dim_state", bucket_key="member_id")
    apply_files(spark, inp, pending, root, run_id, state)
    ledger.record(pending, "SUCCEEDED", run_id, run_ts)
    return pending.select("source_file", "feed", "batch_id", F.col("rows").alias("rows_read"))


def incremental_load(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One incremental run from the landed load log: the files it processed."""
    inp = Inputs(spark, folder, as_of=as_of, run_ts=run_ts)
    root = run_folder(spark, "incremental_load")
    ledger = Ledger(spark, f"{root}/load_log")
    ledger.seed(inp.table("load_log"))
    return run_incremental(spark, inp, ledger, root, run_ts)


def current_state(spark: SparkSession, root: str, as_of) -> DataFrame:
    """The dimension (rebuilt columns) from the latest published state."""
    return dimension.finalize_state(VersionedTable(spark, f"{root}/dim_state", bucket_key="member_id").read(), as_of)


def committed_rows(spark: SparkSession, ledger: Ledger, root: str, layer: str) -> DataFrame:
    """A layer's rows from committed runs only."""
    return spark.read.parquet(f"{root}/{layer}").join(ledger.committed_runs(), "run_id", "left_semi")
