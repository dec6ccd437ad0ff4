"""The standing warehouse: six layer tables and the views over them, kept under
one database and loaded batch by batch or all at once."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.derive import ts_literal
from tierline.operators import dimension, quality, ranking, redemptions, staging
from tierline.operators.layouts import LAYOUTS, raw_record
from tierline.plans.inputs import DEFAULT_AS_OF, DEFAULT_RUN_TS, Inputs
from tierline.sinks import tables, writes
from tierline.sinks.workspace import run_folder

# View name and country code of each country table.
COUNTRY_VIEWS = (("table_india", "IND"), ("table_usa", "USA"), ("table_aus", "AUS"))


def raw_members(inp: Inputs) -> DataFrame:
    """Every landed member row unchanged, as a JSON object in ``raw_record``."""
    return reduce(DataFrame.unionByName, [
        inp.table(f"members_{name}").select(
            "source_file", F.lit(name).alias("layout"), "line_no", raw_record(layout).alias("raw_record"),
            "ingestion_ts", "load_batch_id",
        )
        for name, layout in LAYOUTS.items()
    ])


def _opened(spark: SparkSession, database: str, root: str, label: str) -> str:
    """The name of the warehouse, created if it is missing; a new one without a name."""
    name = database or f"tierline_{uuid.uuid4().hex[:12]}"
    tables.create_layer_tables(spark, root or f"{run_folder(spark, label)}/tables", database=name)
    for view, code in COUNTRY_VIEWS:
        spark.sql(f"CREATE OR REPLACE VIEW {name}.{view} AS SELECT * FROM {name}.dim_member_current WHERE country = '{code}'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name}.enriched_redemptions AS SELECT f.*, d.member_name, d.tier_code, d.country "
        f"FROM {name}.fact_redemption f JOIN {name}.dim_member_current d ON f.member_id = d.member_id"
    )
    return name


def warehouse_load(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS,
                   database: str = None, root: str = None) -> DataFrame:
    """Stage the formal layout, merge each member's latest eligible formal
    record into the current dimension, load partner transactions into the
    fact and expose enriched redemptions and one view per country.  Returns
    the new dimension.

    Name a ``database`` (and the ``root`` folder of its tables) to keep the
    warehouse.  A later load then replaces its own batches in staging, merges
    into the stored dimension and adds the transactions that the fact lacks;
    what other loads brought stays.  Without a name each load makes a new one.
    """
    inp = Inputs(spark, folder, as_of=as_of, run_ts=run_ts)
    db = _opened(spark, database, root, "warehouse_load")
    tables.fill(staging.stage_layout(inp.table("members_formal"), "formal", as_of), db, "stg_member", "partitions")
    source = ranking.latest_valid_record(quality.eligible(spark.table(f"{db}.stg_member"), as_of))
    stored = spark.table(f"{db}.dim_member_current")
    # The table can't be overwritten while it is read, so the merge is written first.
    merged = dimension.upsert(inp.table("member_current") if stored.isEmpty() else stored, source, run_ts)
    tables.fill(writes.materialize(merged, run_folder(spark, "merged_members")), db, "dim_member_current")

    partner = redemptions.flatten_variant(inp.table("redemption_json"))
    known = spark.table(f"{db}.fact_redemption").select("txn_id")
    new = partner.join(known, "txn_id", "left_anti").withColumn("ingestion_ts", ts_literal(run_ts))
    tables.fill(writes.materialize(new, run_folder(spark, "new_redemptions")), db, "fact_redemption", "none")
    return spark.table(f"{db}.dim_member_current").select(*dimension.DIM_COLUMNS)


def warehouse_full_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS,
                           database: str = None, root: str = None) -> DataFrame:
    """Empty the warehouse and load all its layers from the landed feeds.

    Raw records are landed unchanged, all layouts staged, flagged rows put into
    quarantine and each member's latest valid record becomes the dimension;
    redemptions of both feeds are judged together against it.  Tables and views
    keep their names.  Returns the number of rows of each, read by name, and the
    same numbers on every run.

    Without a ``database`` a new one is made that holds the members stored in
    ``folder``, which the refresh replaces.
    """
    inp = Inputs(spark, folder, as_of=as_of, run_ts=run_ts)
    db = _opened(spark, database, root, "warehouse_full_refresh")
    if not database:
        tables.fill(inp.table("member_current"), db, "dim_member_current")
    tables.empty(spark, db)

    tables.fill(raw_members(inp).withColumn("raw_record", F.parse_json("raw_record")), db, "raw_member_feed")
    # Staged once more for the rejects: their raw records would take more space
    # stored aside than all other columns.
    staged = staging.stage_all(inp.member_tables(), as_of, keep_raw=True)
    tables.fill(staged, db, "stg_member")
    rejected = quality.with_flags(staged, as_of).where(quality.any_flag()).withColumns({
        "rejection_reason": quality.reasons(), "raw_payload": F.parse_json("raw_record"), "rejected_ts": ts_literal(run_ts)})
    tables.fill(rejected, db, "dq_member_reject")
    latest = ranking.latest_valid_record(quality.eligible(spark.table(f"{db}.stg_member"), as_of))
    tables.fill(latest.withColumn("updated_ts", ts_literal(run_ts)), db, "dim_member_current")

    both = inp.flat_docs().unionByName(redemptions.flatten_variant(inp.table("redemption_json")))
    rows = writes.materialize(redemptions.numbered(both), run_folder(spark, "redemption_rows"))
    judged = redemptions.quarantine(rows, spark.table(f"{db}.dim_member_current"))
    # Only what the tables hold goes on; the rest of a row served to order copies.
    held = {*tables.table_columns("fact_redemption"), *tables.table_columns("dq_redemption_reject")}
    judged = writes.materialize(judged.select(*[c for c in judged.columns if c in held]), run_folder(spark, "redemptions_judged"))
    tables.fill(judged.where("rejection_reason is null"), db, "fact_redemption")
    tables.fill(judged.where("rejection_reason is not null").withColumn("rejected_ts", ts_literal(run_ts)), db, "dq_redemption_reject")

    return reduce(DataFrame.unionByName, [
        spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object_name"), "rows")
        for name in (*tables.LAYER_TABLES, *[view for view, _ in COUNTRY_VIEWS])
    ])
