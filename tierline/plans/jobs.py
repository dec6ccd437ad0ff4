"""Composed jobs that read landed tables, write layers and return results.

Every job writes under a fresh run folder inside the session's shared
checkpoint folder (see ``tierline.sinks.workspace``) unless a target path is
given, and returns what it wrote, read back, so the result proves the write.
"""

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierline.functions.codes import MEMBER_FLAGS
from tierline.functions.derive import folder_batch, ts_literal
from tierline.operators import dimension, quality, ranking, redemptions, staging
from tierline.operators.layouts import LAYOUTS, layout_for_country
from tierline.plans.inputs import DEFAULT_AS_OF, DEFAULT_RUN_TS, Inputs
from tierline.plans.warehouse import COUNTRY_VIEWS, raw_members
from tierline.sinks import tables, writes
from tierline.sinks.versioned import VersionedTable
from tierline.sinks.workspace import run_folder

# Columns returned by the member loads.
MEMBER_LOAD_COLUMNS = (
    "member_id", "member_name", "tier_code", "dob", "enrollment_date", "flight_date", "country", "age",
    "stale_member", "batch_id", "source_file", "line_no", "ingestion_ts", "rejected", "reasons",
)

# Staging columns kept by the staging table jobs.
STAGING_TABLE_COLUMNS = (
    "layout", "member_id", "member_name", "tier_code", "dob", "enrollment_date", "flight_date", "country", "age",
    "stale_member", "batch_id", "source_file", "line_no", "ingestion_ts",
)

STAGING_SCHEMA = (
    "layout string, member_id string, member_name string, tier_code string, dob date, enrollment_date date, "
    "flight_date date, country string, age bigint, stale_member boolean, source_file string, line_no bigint, "
    "ingestion_ts timestamp_ntz, batch_id string"
)

# First copy of each transaction id of a batch, kept to know repeats in later ones.
FIRST_COPY_SCHEMA = (
    "txn_id string, ingestion_ts timestamp_ntz, source_file string, line_no bigint, pos int, batch_id string"
)

FACT_SCHEMA = (
    "member_id string, txn_id string, txn_date date, partner string, miles_redeemed bigint, status string, "
    "feed string, source_file string, line_no bigint, ingestion_ts timestamp_ntz, pos int, feed_date date, "
    "batch_id string"
)

DIM_SCHEMA = (
    "member_id string, member_name string, enrollment_date date, flight_date date, tier_code string, "
    "agent_name string, state string, post_code bigint, dob date, active_member string, age bigint, "
    "stale_member boolean, updated_ts timestamp_ntz, country string"
)


def _inputs(spark, folder, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> Inputs:
    return Inputs(spark, folder, as_of=as_of, run_ts=run_ts)


# -- member loads -----------------------------------------------------------------

def split_member_load(staged: DataFrame, as_of, rank_first: bool = False):
    """(valid, rejected) for a member load.

    Rejected: every flagged row with its reasons.  Valid: one row per member,
    validated before ranking by default, or ranked first when asked (then a
    member whose newest record is invalid has no valid row).
    """
    flagged = quality.with_flags(staged, as_of)
    rejected = flagged.where(quality.any_flag()).withColumns(
        {"rejected": F.lit(True), "reasons": quality.reasons()}
    )
    if rank_first:
        valid = quality.eligible(ranking.latest_record_wins(staged), as_of)
    else:
        valid = ranking.latest_valid_record(quality.eligible(staged, as_of))
    valid = valid.withColumns({"rejected": F.lit(False), "reasons": F.lit(None).cast("string")})
    return valid, rejected


def run_member_country_job(table: DataFrame, country: str, as_of, output_path=None, rank_first=False):
    """The member load for one country's files: pick the layout by country code
    (unknown codes are refused), stage, flag, keep each member's latest valid
    record, split off rejects and optionally write the valid members as a
    snapshot partitioned by country.  Returns (valid, rejected)."""
    layout = layout_for_country(country)
    staged = staging.stage_layout(table, layout.name, as_of)
    valid, rejected = split_member_load(staged, as_of, rank_first)
    if output_path:
        writes.write_snapshot(valid.select(*MEMBER_LOAD_COLUMNS), output_path, "country")
    return valid, rejected


def member_country_job(spark: SparkSession, folder: str, country: str = "USA", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valid members (one per id) and rejected rows of one country's member table."""
    layout = layout_for_country(country)
    table = _inputs(spark, folder, as_of).table(f"members_{layout.name}")
    out = run_folder(spark, "member_country_job")
    valid, rejected = run_member_country_job(table, country, as_of, output_path=f"{out}/valid")
    return valid.select(*MEMBER_LOAD_COLUMNS).unionByName(rejected.select(*MEMBER_LOAD_COLUMNS))


def quarantine_rows(flagged: DataFrame, run_ts) -> DataFrame:
    """Reject rows for the member quarantine table (flags already attached,
    raw payload in ``raw_record``)."""
    return flagged.where(quality.any_flag()).select(
        "layout", "source_file", "line_no", "ingestion_ts", "batch_id", "member_id",
        quality.reasons().alias("rejection_reason"),
        F.col("raw_record").alias("raw_payload"),
        ts_literal(run_ts).alias("rejected_ts"),
    )


def all_countries_member_load(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """All four layouts in one run under one global member key: rejected rows
    plus each member's latest valid record; valid members are written as a
    snapshot by country and rejects to the quarantine by batch."""
    inp = _inputs(spark, folder, as_of, run_ts)
    out = run_folder(spark, "all_countries_member_load")
    # Staging feeds three outputs, so it is written once and read back.
    staged = writes.materialize(staging.stage_all(inp.member_tables(), as_of, keep_raw=True), f"{out}/stg_member")
    valid, rejected = split_member_load(staged, as_of)
    cols = ("layout", *MEMBER_LOAD_COLUMNS)
    writes.write_snapshot(valid.select(*cols), f"{out}/members_by_country", "country")
    writes.replace_partitions(quarantine_rows(quality.with_flags(staged, as_of), run_ts), f"{out}/quarantine", "batch_id")
    return valid.select(*cols).unionByName(rejected.select(*cols))


# -- redemption loads -------------------------------------------------------------

def run_redemption_flatten(spark: SparkSession, input_path: str, output_path: str, multiline: bool = False):
    """Read nested redemption JSON files with the fixed schema (JSON lines,
    or one multi-line array per file), flatten them and write the
    transactions partitioned by feed date, replacing only the dates present.
    Unreadable records are returned aside instead of failing the job.
    Returns (flattened, corrupt)."""
    from tierline.sources.json_feed import read_redemption_files

    docs, corrupt = read_redemption_files(spark, input_path, multiline=multiline)
    flat = redemptions.flatten_outer(docs).select(*redemptions.TXN_COLUMNS)
    writes.replace_partitions(flat, output_path, "feed_date")
    return flat, corrupt


def redemption_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nested feed flattened and written by feed date, read back."""
    flat = _inputs(spark, folder).flat_docs().select(*redemptions.TXN_COLUMNS)
    out = f"{run_folder(spark, 'redemption_flatten_job')}/fact_by_feed_date"
    writes.replace_partitions(flat, out, "feed_date")
    back = spark.read.schema(
        "member_id string, txn_id string, txn_date date, partner string, miles_redeemed bigint, status string, "
        "feed_date date"
    ).parquet(out)
    return back.select(*redemptions.TXN_COLUMNS)


# -- layers with replacement rules ------------------------------------------------

def land_raw_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every member row unchanged as one semi-structured value, written by batch
    and read back as JSON text."""
    landed = raw_members(_inputs(spark, folder)).withColumn("raw_record", F.parse_json("raw_record"))
    out = f"{run_folder(spark, 'land_raw_members')}/raw_landing"
    writes.replace_partitions(landed, out, "load_batch_id")
    back = spark.read.schema(landed.schema).parquet(out)
    return back.select("source_file", "load_batch_id", "layout", "line_no", F.to_json("raw_record").alias("raw_record"), "ingestion_ts")


def land_raw_redemptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every partner line unchanged (corrupt ones too), written by batch, read back."""
    lines = _inputs(spark, folder).table("redemption_json")
    landed = lines.select(
        "source_file", folder_batch("source_file").alias("load_batch_id"), "line_no",
        F.col("value").alias("raw_record"), "ingestion_ts",
    )
    out = f"{run_folder(spark, 'land_raw_redemptions')}/raw_landing"
    writes.replace_partitions(landed, out, "load_batch_id")
    back = spark.read.schema(
        "source_file string, line_no bigint, raw_record string, ingestion_ts timestamp_ntz, load_batch_id string"
    ).parquet(out)
    return back.select("source_file", "load_batch_id", "line_no", "raw_record", "ingestion_ts")


def create_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the six layer tables in a new folder, land every member record
    of the given tables into the raw landing table, and report each table's
    columns, partition column and row count."""
    root = run_folder(spark, "layer_tables")
    db = f"tierline_{uuid.uuid4().hex[:12]}"
    columns = tables.create_layer_tables(spark, root, database=db)
    landed = raw_members(_inputs(spark, folder)).withColumn("raw_record", F.parse_json("raw_record"))
    tables.fill(landed, db, "raw_member_feed")
    counts = [(name, spark.table(f"{db}.{name}").count()) for name in tables.LAYER_TABLES]
    sizes = spark.createDataFrame(counts, "table_name string, rows bigint")
    summary = columns.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("columns"),
        F.max(F.when(F.col("is_partition"), F.col("column_name"))).alias("partition_column"),
    )
    return summary.join(sizes, "table_name")


def _staging_rows(inp: Inputs) -> DataFrame:
    return inp.staged().select(*STAGING_TABLE_COLUMNS)


def append_member_staging(spark: SparkSession, folder: str, batches=("20240301", "20240302"), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append two batches' staged rows to an empty staging table, by name."""
    inp = _inputs(spark, folder, as_of)
    out = f"{run_folder(spark, 'append_member_staging')}/stg_member"
    staged = _staging_rows(inp)
    for b in batches:
        writes.append_by_name(staged.where(F.col("batch_id") == b), out, STAGING_TABLE_COLUMNS, "batch_id")
    return spark.read.schema(STAGING_SCHEMA).parquet(out).select(*STAGING_TABLE_COLUMNS)


def append_redemption_fact(spark: SparkSession, folder: str, batch: str = "20240301", run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Append one batch's fact rows by column list; the load time is not
    supplied and takes its default, the run timestamp."""
    fact = _inputs(spark, folder, run_ts=run_ts).fact().where(F.col("batch_id") == batch)
    supplied = fact.select(*redemptions.TXN_COLUMNS)
    rows = tables.conform(supplied, "fact_redemption", defaults={"ingestion_ts": run_ts})
    out = f"{run_folder(spark, 'append_redemption_fact')}/fact_redemption"
    writes.append_by_name(rows, out, tables.table_columns("fact_redemption"), "feed_date")
    back = spark.read.schema(
        "member_id string, txn_id string, txn_date date, partner string, miles_redeemed bigint, status string, "
        "ingestion_ts timestamp_ntz, feed_date date"
    ).parquet(out)
    return back.select(*redemptions.TXN_COLUMNS, "ingestion_ts")


def write_members_by_country(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Write the stored dimension, then the upserted one, to the same target
    as full snapshots by country; the target holds only the second."""
    inp = _inputs(spark, folder, as_of, run_ts)
    out = f"{run_folder(spark, 'write_members_by_country')}/members_by_country"
    writes.write_snapshot(inp.table("member_current"), out, "country")
    writes.write_snapshot(inp.current(), out, "country")
    return spark.read.schema(DIM_SCHEMA).parquet(out).select(*dimension.DIM_COLUMNS)


def write_redemptions_by_feed_date(spark: SparkSession, folder: str, feed_date: str = "2024-03-01") -> DataFrame:
    """Write all flattened rows by feed date, then rewrite one date with status
    cleared; every other date's files stay untouched."""
    flat = _inputs(spark, folder).flat_docs().select(*redemptions.TXN_COLUMNS)
    out = f"{run_folder(spark, 'write_redemptions_by_feed_date')}/by_feed_date"
    writes.replace_partitions(flat, out, "feed_date")
    again = flat.where(F.col("feed_date") == F.to_date(F.lit(feed_date))).withColumn(
        "status", F.lit(None).cast("string")
    )
    writes.replace_partitions(again, out, "feed_date")
    back = spark.read.schema(
        "member_id string, txn_id string, txn_date date, partner string, miles_redeemed bigint, status string, "
        "feed_date date"
    ).parquet(out)
    return back.select(*redemptions.TXN_COLUMNS)


def idempotent_member_batch_rerun(spark: SparkSession, folder: str, batch: str = "20240315", as_of=DEFAULT_AS_OF,
                                  run_ts=DEFAULT_RUN_TS, root: str = None) -> DataFrame:
    """Load every batch into staging and quarantine once, then rerun one batch
    twice; the rerun replaces only its own partition in both.  Returns staging;
    the layers lie under ``root`` (a new folder unless given)."""
    root = root or run_folder(spark, "idempotent_member_batch_rerun")
    staged = staging.stage_all(_inputs(spark, folder, as_of).member_tables(), as_of, keep_raw=True)
    rejects = quarantine_rows(quality.with_flags(staged, as_of), run_ts)
    for layer, rows in (("stg_member", staged.select(*STAGING_TABLE_COLUMNS)), ("member_rejects", rejects)):
        writes.replace_partitions(rows, f"{root}/{layer}", "batch_id")
        for _ in range(2):
            writes.replace_partition(rows, f"{root}/{layer}", "batch_id", batch)
    return spark.read.schema(STAGING_SCHEMA).parquet(f"{root}/stg_member").select(*STAGING_TABLE_COLUMNS)


def idempotent_redemption_rerun(spark: SparkSession, folder: str, batch: str = "20240315") -> DataFrame:
    """Load every batch's fact rows once, then rerun one batch twice; the fact
    holds its rows once and other batches' files are untouched."""
    fact = _inputs(spark, folder).fact()
    out = f"{run_folder(spark, 'idempotent_redemption_rerun')}/fact"
    writes.replace_partitions(fact, out, "batch_id")
    for _ in range(2):
        writes.replace_partition(fact, out, "batch_id", batch)
    return spark.read.schema(FACT_SCHEMA).parquet(out).select(*redemptions.FACT_COLUMNS)


# -- audits and reports that write ------------------------------------------------------

def _count(df: DataFrame) -> int:
    return int(df.count())


def batch_metrics_row(inp: Inputs, batch: str, scratch: str) -> dict:
    """The audit figures of one batch, as plain numbers.  Rows are counted while
    the batch's staged and fact rows are written under ``scratch``; only what
    needs their ids together is counted from there."""
    bad = F.greatest(*quality.member_rules(inp.as_of).values())
    miss = F.col("member_id").isNull() | F.col("member_name").isNull() | F.col("enrollment_date").isNull()
    members, spent = Observation("staged_rows"), Observation("fact_rows")
    staged = writes.materialize(inp.staged().where(F.col("batch_id") == batch).observe(
        members,
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~bad).alias("valid_rows"),
        F.count_if(bad).alias("rejected_rows"),
        F.count_if(miss).alias("null_mandatory_rows"),
    ), f"{scratch}/stg_member")
    fact = writes.materialize(
        inp.fact().where(F.col("batch_id") == batch).observe(spent, F.count(F.lit(1)).alias("fact_rows")),
        f"{scratch}/fact_redemption",
    )
    per_id = staged.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(~bad).alias("valid")
    )
    ids = per_id.agg(F.count_if(F.col("n") > 1).alias("duplicate_member_ids"), F.count_if("valid").alias("target_members"))
    m = {**members.get, **spent.get, **ids.first().asDict()}
    m["duplicate_txn_ids"] = _count(redemptions.duplicate_txns(fact))
    m["orphan_txns"] = _count(redemptions.orphans(fact, inp.current()))
    return {k: int(v or 0) for k, v in m.items()}


METRIC_COLUMNS = (
    "batch_id", "input_rows", "valid_rows", "rejected_rows", "null_mandatory_rows", "duplicate_member_ids",
    "target_members", "fact_rows", "duplicate_txn_ids", "orphan_txns",
)


def record_batch_metrics(spark: SparkSession, inp: Inputs, batch: str, metrics_path: str) -> DataFrame:
    """Compute a batch's audit row, store it with duration and records per
    second (replacing that batch's earlier row), store its valid member counts
    per country, and return the audit row."""
    t0 = time.perf_counter()
    m = batch_metrics_row(inp, batch, f"{metrics_path}/_scratch/{batch}/{uuid.uuid4().hex}")
    seconds = time.perf_counter() - t0
    row = [batch] + [m[c] for c in METRIC_COLUMNS[1:]]
    schema = ", ".join(f"{c} {'string' if c == 'batch_id' else 'bigint'}" for c in METRIC_COLUMNS)
    audit = spark.createDataFrame([tuple(row)], schema)
    stored = audit.withColumns({
        "duration_sec": F.lit(round(seconds, 3)),
        "records_per_sec": F.lit(round((m["input_rows"] + m["fact_rows"]) / seconds, 1) if seconds else None),
    })
    writes.replace_partition(stored, f"{metrics_path}/batch_audit", "batch_id", batch)
    counts = batch_country_counts_of(inp).where(F.col("batch_id") == batch)
    writes.replace_partition(counts, f"{metrics_path}/batch_country_counts", "batch_id", batch)
    return audit


def batch_country_counts_of(inp: Inputs) -> DataFrame:
    """Valid staged rows and distinct members per batch and country."""
    valid, _ = quality.split_valid_rejected(inp.staged(), inp.as_of)
    return valid.groupBy("batch_id", "country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("member_id").alias("members")
    )


def batch_country_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valid staged rows and distinct members per batch and country."""
    return batch_country_counts_of(_inputs(spark, folder, as_of))


def batch_metrics(spark: SparkSession, folder: str, batch: str = "20240315", as_of=DEFAULT_AS_OF) -> DataFrame:
    """One audit row for a batch, also appended to a metrics table."""
    inp = _inputs(spark, folder, as_of)
    return record_batch_metrics(spark, inp, batch, run_folder(spark, "batch_metrics"))


def quality_suite(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The nine read-only checks; listing checks store their offending rows,
    and each check reports its violation count.

    Staging, the fact and the current dimension are written once under the
    run folder and every check reads them, instead of each check recomputing
    them from the landed files.
    """
    inp = _inputs(spark, folder, as_of, run_ts)
    out = run_folder(spark, "quality_suite")
    staged = writes.materialize(inp.staged(), f"{out}/stg_member")
    fact = writes.materialize(inp.fact(), f"{out}/fact_redemption")
    latest = ranking.latest_valid_record(quality.eligible(staged, as_of))
    current = writes.materialize(
        dimension.upsert(inp.table("member_current"), latest, run_ts), f"{out}/dim_member_current"
    )
    listing = {
        "duplicate_members": quality.duplicate_members(staged),
        "invalid_tier": quality.check_invalid_tier(staged),
        "flight_before_enrollment": quality.check_flight_before_enrollment(staged),
        "future_dob": quality.check_future_dob(staged, as_of),
        "duplicate_txns": redemptions.duplicate_txns(fact),
        "negative_miles": redemptions.negative_miles(fact),
        "orphan_redemptions": redemptions.orphans(fact, current),
        "unknown_statuses": redemptions.unknown_statuses(fact),
    }
    parts = [quality.missing_mandatory(staged).select(
        F.lit("missing_mandatory").alias("check_name"), F.col("missing_mandatory").alias("violations")
    )]
    for name, rows in listing.items():
        stored = writes.materialize(rows, f"{out}/checks/{name}")
        parts.append(stored.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        ))
    return reduce(DataFrame.unionByName, parts)


def enforce_table_contract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """NOT NULL and primary-key violations of the fact and dimension after
    conforming them to their table contracts."""
    inp = _inputs(spark, folder, as_of)
    fact = tables.conform(inp.fact().select(*redemptions.TXN_COLUMNS, "ingestion_ts"), "fact_redemption")
    dim = tables.conform(inp.current(), "dim_member_current")

    def violations(df, table_name, not_null, key):
        agg = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null],
            (F.count(F.col(key)) - F.count_distinct(F.col(key))).alias(f"primary_key_{key}"),
        )
        names = [f"not_null_{c}" for c in not_null] + [f"primary_key_{key}"]
        args = ", ".join(f"'{n}', `{n}`" for n in names)
        return agg.select(
            F.lit(table_name).alias("table_name"),
            F.expr(f"stack({len(names)}, {args}) AS (check_name, violations)"),
        ).withColumn("violations", F.col("violations").cast("bigint"))

    return violations(fact, "fact_redemption", ("member_id", "feed_date", "txn_id"), "txn_id").unionByName(
        violations(dim, "dim_member_current", ("member_id", "member_name", "enrollment_date"), "member_id")
    )


# -- views and routing ------------------------------------------------------------

def publish_dimension(spark: SparkSession, dim: DataFrame, label: str) -> DataFrame:
    """Write the dimension as a new version and return it read back."""
    store = VersionedTable(spark, f"{run_folder(spark, label)}/dim_member_current")
    store.publish(dim)
    return store.read()


def register_country_views(dim: DataFrame, views=COUNTRY_VIEWS, prefix: str = "") -> list:
    """One temporary view per country over the stored dimension (no copy)."""
    names = []
    for view, code in views:
        dim.where(F.col("country") == code).createOrReplaceTempView(prefix + view)
        names.append(prefix + view)
    return names


def country_views(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The three country views, unioned with the view's name."""
    dim = publish_dimension(spark, _inputs(spark, folder, as_of, run_ts).current(), "country_views")
    register_country_views(dim)
    parts = [spark.table(v).select(F.lit(v).alias("view_name"), "member_id", "country") for v, _ in COUNTRY_VIEWS]
    return reduce(DataFrame.unionByName, parts)


def route_countries(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Route current members to one partition and view per active configured
    country, taken from the code table, and count them per country."""
    inp = _inputs(spark, folder, as_of, run_ts)
    codes = inp.table("country_codes").where(F.col("active")).select(F.col("country_code").alias("country"))
    active = [r[0] for r in codes.distinct().collect()]
    routed = inp.current().where(F.col("country").isin(*active))
    out = f"{run_folder(spark, 'route_countries')}/members_by_country"
    writes.write_snapshot(routed, out, "country")
    stored = spark.read.schema(DIM_SCHEMA).parquet(out)
    register_country_views(stored, [(f"route_{c.lower()}", c) for c in active])
    counts = stored.groupBy("country").agg(F.count(F.lit(1)).alias("members"))
    return codes.join(counts, "country", "left").select(
        "country", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")
    )


# -- corrections and replays ------------------------------------------------------

def correct_batch(spark: SparkSession, inp: Inputs, batch: str, state_dim: DataFrame, root: str) -> DataFrame:
    """Retract a corrected batch that now has no rows.

    The batch's staging and quarantine partitions are emptied; only members
    with records in the batch are re-ranked, from the stored table and every
    remaining eligible record; members left without a candidate drop out.
    Returns the corrected dimension (rebuilt columns)."""
    staged = inp.staged()
    raw = staging.stage_all(inp.member_tables(), inp.as_of, keep_raw=True)
    rejects = quarantine_rows(quality.with_flags(raw, inp.as_of), inp.run_ts)
    for layer, rows in (("stg_member", staged), ("member_rejects", rejects)):
        writes.replace_partitions(rows, f"{root}/{layer}", "batch_id")
        writes.replace_partition(rows.limit(0), f"{root}/{layer}", "batch_id", batch)
    remaining = spark.read.schema(staged.schema).parquet(f"{root}/stg_member")
    affected = staged.where(F.col("batch_id") == batch).where(F.col("member_id").isNotNull()).select(
        "member_id"
    ).distinct()
    current = inp.table("member_current").join(affected, "member_id", "left_semi")
    eligible = quality.eligible(remaining, inp.as_of).join(affected, "member_id", "left_semi")
    redone = dimension.rebuild(current, eligible, inp.as_of)
    untouched = state_dim.join(affected, "member_id", "left_anti")
    return untouched.select(*dimension.REBUILT_COLUMNS).unionByName(redone.select(*dimension.REBUILT_COLUMNS))


def correct_batch_rerank(spark: SparkSession, folder: str, batch: str = "20240315", as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dimension after retracting one batch: as if it had never arrived."""
    inp = _inputs(spark, folder, as_of)
    root = run_folder(spark, "correct_batch_rerank")
    return correct_batch(spark, inp, batch, inp.rebuilt(), root)


def replay_batches(spark: SparkSession, state: DataFrame, eligible_rows: DataFrame, batches, as_of) -> DataFrame:
    """Merge each batch's eligible rows into the state in the given order,
    with the recency guard.  Returns the final rebuilt-dimension rows."""
    return dimension.finalize_state(dimension.replay_guarded(state, eligible_rows, batches), as_of)


def daily_upsert_replay(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replay the daily batches in order with the guarded merge, starting
    from the stored table; the result equals the full rebuild.

    The eligible staged rows are written once, partitioned by batch, and then
    brought to the stored members once for all merges.
    """
    inp = _inputs(spark, folder, as_of)
    path = f"{run_folder(spark, 'daily_upsert_replay')}/eligible"
    eligible_rows = inp.eligible()
    writes.replace_partitions(eligible_rows, path, "batch_id")
    eligible = spark.read.schema(eligible_rows.schema).parquet(path)
    batches = sorted(r[0] for r in eligible.select("batch_id").distinct().collect())
    state = dimension.state_from_current(inp.table("member_current"))
    return replay_batches(spark, state, eligible, batches, as_of)


# -- one day end to end ------------------------------------------------------------

def run_daily_batch(spark: SparkSession, inp: Inputs, batch: str, root: str) -> DataFrame:
    """Run one batch over both feeds into the layers under ``root``.

    Lands the batch's raw member records and partner lines, stages and flags
    its member rows (rejects to the quarantine), merges its latest valid
    records into the dimension state with the recency guard, loads its fact
    rows, quarantines its bad redemption rows (repeats of transactions from
    other batches loaded before included) and stores its audit row.
    Every layer write replaces exactly the batch's partition and the merge is
    idempotent, so running the same batch again leaves every table as after
    one run.  Returns the audit row.
    """
    as_of, run_ts = inp.as_of, inp.run_ts
    lines = inp.table("redemption_json").where(folder_batch("source_file") == batch).select(
        "source_file", F.lit("partner_api").alias("layout"), "line_no", F.col("value").alias("raw_record"),
        "ingestion_ts", folder_batch("source_file").alias("load_batch_id"),
    )
    landed = raw_members(inp).where(F.col("load_batch_id") == batch).unionByName(lines)
    writes.replace_partition(landed, f"{root}/raw_landing", "load_batch_id", batch)

    staged = staging.stage_all(
        {n: inp.table(f"members_{n}").where(F.col("load_batch_id") == batch) for n in LAYOUTS}, as_of, keep_raw=True
    )
    flagged = writes.materialize(quality.with_flags(staged, as_of), f"{root}/_scratch/{batch}/{uuid.uuid4().hex}")
    writes.replace_partition(flagged.drop("raw_record", *MEMBER_FLAGS), f"{root}/stg_member", "batch_id", batch)
    writes.replace_partition(quarantine_rows(flagged, run_ts), f"{root}/member_rejects", "batch_id", batch)

    state = VersionedTable(spark, f"{root}/dim_state", bucket_key="member_id")
    previous = state.read() if state.current_path() else dimension.state_from_current(inp.table("member_current"))
    cands = dimension.candidates_from_staged(flagged.where(~quality.any_flag()))
    state.publish(dimension.merge_guarded(previous, cands))
    dim = state.read()

    fact = inp.fact().where(F.col("batch_id") == batch)
    writes.replace_partition(fact, f"{root}/fact_redemption", "batch_id", batch)
    flat = redemptions.numbered(redemptions.flatten_outer(inp.table("redemption_docs").where(F.col("load_batch_id") == batch)))
    flat = writes.materialize(flat, run_folder(spark, "redemption_rows"))
    ids = f"{root}/redemption_ids"
    stored = None
    if writes.path_exists(spark, ids):
        stored = spark.read.schema(FIRST_COPY_SCHEMA).parquet(ids).where(F.col("batch_id") != batch)
    rejects = redemptions.quarantine(flat, dim, stored).where(F.col("rejection_reason").isNotNull()).select(
        "member_id", "txn_id", "rejection_reason", ts_literal(run_ts).alias("rejected_ts"),
        "source_file", "line_no", "batch_id",
    )
    writes.replace_partition(rejects, f"{root}/redemption_rejects", "batch_id", batch)
    writes.replace_partition(redemptions.first_copies(flat).withColumn("batch_id", F.lit(batch)), ids, "batch_id", batch)
    return record_batch_metrics(spark, inp, batch, f"{root}/metrics")


def daily_batch_run(spark: SparkSession, folder: str, batch: str = "20240315", as_of=DEFAULT_AS_OF,
                    run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """One day's batch end to end; returns its audit row."""
    inp = _inputs(spark, folder, as_of, run_ts)
    return run_daily_batch(spark, inp, batch, run_folder(spark, "daily_batch_run"))
