"""Named queries over a folder of landed tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame; the run
parameters (``as_of``, ``run_ts``, batch ids) default to the values in
``tierline.plans.inputs`` and may be overridden by keyword.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.codes import MEMBER_FLAGS
from tierline.functions.dates import compact_ymd_date
from tierline.functions.derive import age_at, as_date, batch_id_of, folder_batch, stale_at, stale_label, ts_literal
from tierline.functions.text import blank_to_null, clean_code
from tierline.operators import dimension, history, quality, ranking, redemptions, reports, sketches, staging
from tierline.operators.layouts import LAYOUTS, normalize
from tierline.plans.inputs import DEFAULT_AS_OF, DEFAULT_RUN_TS, Inputs
from tierline.sinks import writes
from tierline.sinks.versioned import VersionedTable
from tierline.sinks.workspace import run_folder

ROW_ID = ("layout", "source_file", "line_no", "ingestion_ts")

# Columns of a ranked member record.
RANKED_COLUMNS = (
    "member_id", "layout", "source_file", "line_no", "ingestion_ts", "member_name", "tier_code", "country",
    "enrollment_date", "flight_date", "dob", "age", "stale_member",
)


def _inputs(spark, folder, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> Inputs:
    return Inputs(spark, folder, as_of=as_of, run_ts=run_ts)


# -- layouts and staging ----------------------------------------------------

_NORMALIZED = (
    "member_id", "member_name", "tier_code", "dob", "enrollment_date", "flight_date", "country",
    "batch_id", "source_file", "line_no", "ingestion_ts",
)


def normalize_usa(spark: SparkSession, folder: str) -> DataFrame:
    """USA rows in canonical columns: ISO dates read strictly, tier upper-cased."""
    return normalize(_inputs(spark, folder).table("members_usa"), LAYOUTS["usa"]).select(*_NORMALIZED)


def normalize_aus(spark: SparkSession, folder: str) -> DataFrame:
    """AUS rows in canonical columns: month-day-year digits, seven-digit values padded."""
    return normalize(_inputs(spark, folder).table("members_aus"), LAYOUTS["aus"]).select(*_NORMALIZED)


def normalize_ind(spark: SparkSession, folder: str) -> DataFrame:
    """IND rows in canonical columns: month-first slash dates, marker kept."""
    cols = list(_NORMALIZED)
    cols.insert(6, "individual_or_corporate")
    return normalize(_inputs(spark, folder).table("members_ind"), LAYOUTS["ind"]).select(*cols)


def stage_formal_feed(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Formal rows cleaned, parsed and derived, in the staging table's order."""
    return staging.stage_formal(_inputs(spark, folder, as_of).table("members_formal"), as_of)


def stage_all_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every member row of all four layouts in one canonical shape."""
    return _inputs(spark, folder, as_of).staged()


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Names trimmed and tiers trimmed and upper-cased in the three regional layouts."""
    inp = _inputs(spark, folder)
    parts = []
    for name in ("usa", "aus", "ind"):
        n = normalize(inp.table(f"members_{name}"), LAYOUTS[name])
        parts.append(n.select(
            "layout", "source_file", "line_no", "ingestion_ts",
            blank_to_null("member_name").alias("member_name"), clean_code("tier_code").alias("tier_code"),
        ))
    return reduce(DataFrame.unionByName, parts)


def derive_age(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age in completed years for every distinct birth date in the feeds."""
    staged = _inputs(spark, folder, as_of).staged(("usa", "ind", "formal"))
    dobs = staged.where(F.col("dob").isNotNull()).select("dob").distinct()
    return dobs.select("dob", age_at("dob", as_of).alias("age"))


def derive_stale(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staleness for every distinct last-flight date in the feeds."""
    staged = _inputs(spark, folder, as_of).staged()
    flights = staged.where(F.col("flight_date").isNotNull()).select("flight_date").distinct()
    return flights.select("flight_date", stale_at("flight_date", as_of).alias("stale_member"))


def audit_columns(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Each USA row stamped with the run's batch id and one run timestamp."""
    usa = _inputs(spark, folder).table("members_usa")
    return usa.select(
        "source_file", "line_no", F.col("load_batch_id").alias("batch_id"),
        F.lit(batch_id_of(as_of)).alias("run_batch_id"),
        ts_literal(run_ts).alias("run_ts"),
    )


def stale_status_label(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """STALE / ACTIVE / UNKNOWN for every staged row."""
    staged = _inputs(spark, folder, as_of).staged()
    return staged.select(*ROW_ID, "flight_date", stale_label("stale_member").alias("stale_status"))


# -- quality ------------------------------------------------------------------

def member_quality_flags(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six never-NULL quality flags on every staged row."""
    return _inputs(spark, folder, as_of).flagged().select(*ROW_ID, "member_id", *MEMBER_FLAGS)


def split_valid_rejected(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every staged row labelled valid or rejected."""
    staged = _inputs(spark, folder, as_of).staged()
    return staged.select(*ROW_ID, "member_id", quality.side_label(as_of).alias("side"))


def filter_eligible_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged rows eligible for the current dimension."""
    return _inputs(spark, folder, as_of).eligible().select(
        *ROW_ID, "member_id", "member_name", "tier_code", "enrollment_date", "flight_date", "dob", "country"
    )


def check_invalid_tier(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged rows whose tier is present but not PLT, GLD or SLV."""
    staged = _inputs(spark, folder, as_of).staged()
    return quality.check_invalid_tier(staged).select(*ROW_ID, "member_id", "tier_code")


def check_flight_before_enrollment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged rows whose last flight is dated strictly before their enrolment."""
    staged = _inputs(spark, folder, as_of).staged()
    return quality.check_flight_before_enrollment(staged).select(
        *ROW_ID, "member_id", "enrollment_date", "flight_date"
    )


def check_future_dob(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged rows born after the as-of date."""
    staged = _inputs(spark, folder, as_of).staged(("usa", "ind", "formal"))
    return quality.check_future_dob(staged, as_of).select(*ROW_ID, "member_id", "dob")


def check_missing_mandatory(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: staged rows lacking a member id, a name or an enrolment date."""
    return quality.missing_mandatory(_inputs(spark, folder, as_of).staged())


def check_duplicate_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Member ids in more than one staged row across all batches and layouts."""
    return quality.duplicate_members(_inputs(spark, folder, as_of).staged())


def check_duplicates_in_batch(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Member ids repeated within one layout and batch."""
    return quality.duplicates_in_batch(_inputs(spark, folder, as_of).staged())


def check_invalid_country(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged rows whose country is missing or not an active configured code."""
    inp = _inputs(spark, folder, as_of)
    return quality.check_invalid_country(inp.staged(), inp.table("country_codes")).select(
        *ROW_ID, "member_id", "country"
    )


def check_unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date fields whose raw text is present but cannot be read."""
    inp = _inputs(spark, folder)
    parts = []
    for name, layout in LAYOUTS.items():
        raw = inp.table(f"members_{name}")
        fields = layout.date_fields()
        # Keep the raw text beside each parsed date in one projection.
        proj = raw.select(
            F.lit(name).alias("layout"), "source_file", "line_no", "ingestion_ts",
            *[F.col(src).alias(f"_raw_{k}") for k, src in fields.items()],
            *[layout.mapping[k][1](src).alias(k) for k, src in fields.items()],
        )
        checked = quality.unparseable_dates(proj, {k: f"_raw_{k}" for k in fields})
        parts.append(checked.select(*ROW_ID, "field", "raw_value"))
    return reduce(DataFrame.unionByName, parts)


def reject_reason_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rejected staged rows per layout and failed rule."""
    flagged = _inputs(spark, folder, as_of).flagged()
    n = len(MEMBER_FLAGS)
    args = ", ".join(f"'{f}', `{f}`" for f in MEMBER_FLAGS)
    long = flagged.select("layout", F.expr(f"stack({n}, {args}) AS (reason, hit)")).where("hit")
    return long.groupBy("layout", "reason").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Every rejected staged row with its reasons and raw payload, written to
    a quarantine table partitioned by batch (replacing only the batches in
    the run) and returned read back."""
    inp = _inputs(spark, folder, as_of, run_ts)
    staged = staging.stage_all(inp.member_tables(), as_of, keep_raw=True)
    flagged = quality.with_flags(staged, as_of)
    rejects = flagged.where(quality.any_flag()).select(
        *ROW_ID, "batch_id", "member_id",
        quality.reasons().alias("rejection_reason"),
        F.col("raw_record").alias("raw_payload"),
        ts_literal(run_ts).alias("rejected_ts"),
    )
    out = f"{run_folder(spark, 'quarantine_members')}/member_rejects"
    writes.replace_partitions(rejects, out, "batch_id")
    back = spark.read.schema(
        "layout string, source_file string, line_no bigint, ingestion_ts timestamp_ntz, member_id string, "
        "rejection_reason string, raw_payload string, rejected_ts timestamp_ntz, batch_id string"
    ).parquet(out)
    return back.select(*ROW_ID, "batch_id", "member_id", "rejection_reason", "raw_payload", "rejected_ts")


# -- ranking and the dimension ----------------------------------------------------

def latest_record_wins(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each member's best staged record of any quality."""
    return ranking.latest_record_wins(_inputs(spark, folder, as_of).staged()).select(*RANKED_COLUMNS)


def latest_valid_record(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each member's best eligible staged record (validated before ranking)."""
    cols = list(RANKED_COLUMNS)
    cols[11:11] = ["agent_name", "state", "post_code", "active_member"]
    return _inputs(spark, folder, as_of).latest_valid().select(*cols)


def current_members_rank_first(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rank first, then keep a member only when its newest record is clean."""
    top = ranking.latest_record_wins(_inputs(spark, folder, as_of).staged())
    return quality.eligible(top, as_of).select(*RANKED_COLUMNS)


def upsert_current_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The merged dimension, published as a new version (readers switch to it
    only after the write succeeded) and returned read back."""
    dim = _inputs(spark, folder, as_of, run_ts).current()
    store = VersionedTable(spark, f"{run_folder(spark, 'upsert_current_members')}/dim_member_current")
    store.publish(dim)
    return store.read().select(*dimension.DIM_COLUMNS)


def rebuild_current_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dimension rebuilt from the stored table and every eligible staged record."""
    return _inputs(spark, folder, as_of).rebuilt()


def refresh_age_and_staleness(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored dimension with age and staleness recomputed at the as-of date."""
    return dimension.refresh(_inputs(spark, folder, as_of).table("member_current"), as_of)


def member_country_moves(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members whose latest valid record is in another country than stored."""
    inp = _inputs(spark, folder, as_of)
    return dimension.country_moves(inp.table("member_current"), inp.latest_valid())


def member_history(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each member's countries and tiers as periods without gaps or overlaps;
    the last one is that of the rebuilt dimension."""
    inp = _inputs(spark, folder, as_of)
    return history.periods(inp.table("member_current"), inp.eligible())


# -- redemptions ----------------------------------------------------------------

def flatten_redemptions_outer(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction of the nested feed; empty documents keep one NULL row."""
    return _inputs(spark, folder).flat_docs().select(*redemptions.TXN_COLUMNS)


def flatten_redemptions_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of partner JSON lines read by path; elements without an id drop out."""
    lines = _inputs(spark, folder).table("redemption_json")
    return redemptions.flatten_variant(lines).select(*redemptions.TXN_COLUMNS)


def scan_redemption_json(spark: SparkSession, folder: str) -> DataFrame:
    """Partner lines parsed with the fixed document schema; unreadable lines kept as corrupt."""
    lines = _inputs(spark, folder).table("redemption_json")
    return redemptions.parse_lines(lines).select(
        "source_file", "line_no", "member_id", "feed_date", "redemptions", "corrupt_record"
    )


def capture_corrupt_redemption_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Partner lines that are not well-formed JSON objects."""
    lines = _inputs(spark, folder).table("redemption_json")
    return redemptions.corrupt_lines(lines).select("source_file", "line_no", "ingestion_ts", "value")


def load_redemption_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The redemption fact: transactions with an id from both feeds."""
    return _inputs(spark, folder).fact().select(*redemptions.FACT_COLUMNS)


def check_negative_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with negative miles."""
    return redemptions.negative_miles(_inputs(spark, folder).fact()).select(
        "txn_id", "member_id", "feed", "source_file", "line_no", "miles_redeemed"
    )


def check_duplicate_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids in more than one fact row."""
    return redemptions.duplicate_txns(_inputs(spark, folder).fact())


def check_unknown_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct statuses outside COMPLETED, PENDING and CANCELLED."""
    return redemptions.unknown_statuses(_inputs(spark, folder).fact())


def check_orphan_redemptions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows whose member is NULL or not in the current dimension."""
    inp = _inputs(spark, folder, as_of)
    return redemptions.orphans(inp.fact(), inp.current(), inp.hot_members()).select(*redemptions.TXN_COLUMNS, "feed")


def enrich_redemptions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows with their member's current name, country and tier."""
    inp = _inputs(spark, folder, as_of)
    return redemptions.enrich(inp.fact(), inp.current(), inp.hot_members())


def redemptions_at_txn_date(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every fact row with the country and tier that its member had on the
    transaction date, so that reports of past months don't change when members
    move.  All NULL for unknown members and dates before their first record."""
    inp = _inputs(spark, folder, as_of)
    periods = history.periods(inp.table("member_current"), inp.eligible())
    fact = inp.fact().select(
        "txn_id", "member_id", "txn_date", "partner", "miles_redeemed", "status", "feed", "source_file", "line_no"
    )
    return history.at_date(fact, periods, "txn_date", inp.hot_members())


def _quarantined(inp: Inputs, label: str) -> DataFrame:
    """The nested feed's transactions with the rules they break."""
    flat = writes.materialize(redemptions.numbered(inp.flat_docs()), run_folder(inp.spark, label))
    return redemptions.quarantine(flat, inp.current())


def redemption_reject_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quarantined redemption rows per broken rule."""
    return redemptions.reason_counts(_quarantined(_inputs(spark, folder, as_of), "redemption_reject_counts"))


def file_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner JSON file: lines, corrupt lines, transactions, and those without an id."""
    lines = _inputs(spark, folder).table("redemption_json")
    ok = redemptions.is_json_object("value")
    per_line = lines.select(
        "source_file",
        ok.alias("ok"),
        F.when(ok, F.from_json("value", "redemptions array<string>")["redemptions"]).alias("arr"),
    ).select(
        "source_file", "ok",
        F.coalesce(F.size("arr"), F.lit(0)).alias("n"),
        F.coalesce(
            F.size(F.filter("arr", lambda e: blank_to_null(F.get_json_object(e, "$.txn_id")).isNull())),
            F.lit(0),
        ).alias("n_no_id"),
    )
    return per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("ok")).cast("bigint").alias("corrupt_lines"),
        F.sum("n").cast("bigint").alias("txns"),
        F.sum("n_no_id").cast("bigint").alias("txns_without_id"),
    ).withColumn("loaded_txns", F.col("txns") - F.col("txns_without_id"))


# -- reports ----------------------------------------------------------------------

def members_by_country(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current members per country, ordered by country."""
    return reports.members_by_country(_inputs(spark, folder, as_of).current())


def miles_by_country_tier(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct redeeming members and total miles per current country and tier."""
    inp = _inputs(spark, folder, as_of)
    return reports.miles_by_country_tier(inp.current(), inp.fact())


def stale_members_by_country(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current members per country and staleness label at the as-of date."""
    return reports.stale_members_by_country(_inputs(spark, folder, as_of).current(), as_of)


def member_key_skew(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k member ids with the most nested-feed rows and their share."""
    return reports.member_key_skew(_inputs(spark, folder).table("redemption_docs"), k)


def approx_member_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy member ids of the nested feed found in one bounded-memory pass."""
    return sketches.heavy_members(_inputs(spark, folder).table("redemption_docs"))


def approx_redeeming_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct redeeming members per current country and tier."""
    inp = _inputs(spark, folder, as_of)
    return sketches.approx_redeeming_members(inp.current(), inp.fact())


# -- further reports ----------------------------------------------------------------

def member_tier_changes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members whose latest valid record carries another tier than the stored
    dimension (NULL is a value of its own): old and new tier, for reporting
    upgrades and downgrades."""
    inp = _inputs(spark, folder, as_of)
    old = inp.table("member_current").select("member_id", F.col("tier_code").alias("old_tier"))
    new = inp.latest_valid().select(
        "member_id", F.col("tier_code").alias("new_tier"), F.col("layout").alias("new_layout"),
        F.col("enrollment_date").alias("new_enrollment_date"),
    )
    return old.join(new, "member_id").where(~F.col("old_tier").eqNullSafe(F.col("new_tier")))


def redemptions_by_partner_month(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accepted redemption transactions per partner and transaction month:
    transactions, distinct members and miles.  Partners are compared trimmed
    and upper-cased (blank as NULL); rows without a transaction date form a
    NULL month."""
    judged = _quarantined(_inputs(spark, folder, as_of), "redemptions_by_partner_month")
    accepted = judged.where(F.col("rejection_reason").isNull())
    keyed = accepted.select(
        clean_code("partner").alias("partner"),
        F.trunc("txn_date", "month").alias("txn_month"),
        "member_id", "miles_redeemed",
    )
    return keyed.groupBy("partner", "txn_month").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_distinct("member_id").alias("members"),
        F.sum("miles_redeemed").cast("bigint").alias("total_miles"),
    )


def stale_members_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stale current members per country and tier, with the mean and largest
    number of days since their last flight, for re-engagement campaigns."""
    dim = _inputs(spark, folder, as_of).current()
    days = F.datediff(as_date(as_of), F.col("flight_date"))
    stale = dim.where(stale_at("flight_date", as_of)).select("country", "tier_code", days.alias("days"))
    return stale.groupBy("country", "tier_code").agg(
        F.count(F.lit(1)).alias("stale_members"),
        F.round(F.avg("days"), 1).alias("avg_days_since_flight"),
        F.max("days").cast("bigint").alias("max_days_since_flight"),
    )


def partner_feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per partner file, the seconds from the start of its folder's date to its
    first landing: negative when early, NULL without a valid date."""
    files = _inputs(spark, folder).table("redemption_json").groupBy("source_file").agg(F.min("ingestion_ts").alias("landed_ts"))
    dated = files.withColumn("feed_date", compact_ymd_date(folder_batch("source_file")))
    # By calendar fields, so that no time zone plays a part.
    of_day = F.hour("landed_ts") * 3600 + F.minute("landed_ts") * 60 + F.second("landed_ts")
    lag = F.datediff("landed_ts", "feed_date").cast("bigint") * 86400 + of_day
    return dated.select("source_file", "feed_date", "landed_ts", lag.alias("lag_seconds"))


def member_identity_conflicts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Member ids whose stored and eligible records have several names or birth
    dates, so that one id may stand for different people.  Names are compared
    without regard to case and spacing."""
    inp = _inputs(spark, folder, as_of)
    columns = ("member_id", "member_name", "dob")
    records = inp.table("member_current").select(*columns).unionByName(inp.eligible().select(*columns))
    name = F.regexp_replace(F.trim(F.upper("member_name")), " +", " ")
    found = records.groupBy("member_id").agg(F.count_distinct(name).alias("names"), F.count_distinct("dob").alias("birth_dates"))
    return found.where((F.col("names") > 1) | (F.col("birth_dates") > 1))


def missing_feed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of days without a file, per feed, within the days that any
    feed has files for.  A file's day is the date folder of its path."""
    inp = _inputs(spark, folder)
    tables = {**{name: f"members_{name}" for name in LAYOUTS}, "redemptions": "redemption_docs", "partner_api": "redemption_json"}
    days = reduce(DataFrame.unionByName, [
        inp.table(table).select(F.lit(feed).alias("feed"), compact_ymd_date(folder_batch("source_file")).alias("day"))
        for feed, table in tables.items()
    ]).where(F.col("day").isNotNull()).distinct()
    # The days around the period stand for files of every feed, so gaps at its ends count.
    ends = days.agg(F.date_sub(F.min("day"), 1).alias("first"), F.date_add(F.max("day"), 1).alias("last")).where(F.col("first").isNotNull())
    ends = ends.select(F.explode(F.array(*map(F.lit, tables))).alias("feed"), "first", "last")
    known = days.unionByName(ends.select("feed", F.explode(F.array("first", "last")).alias("day")))
    following = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    gaps = known.withColumn("_next", following).where(F.datediff("_next", "day") > 1)
    return gaps.select(
        "feed", F.date_add("day", 1).alias("first_day"), F.date_sub("_next", 1).alias("last_day"),
        (F.datediff("_next", "day") - 1).cast("bigint").alias("days"),
    )
