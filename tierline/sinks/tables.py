"""The six typed layer tables: raw landing, staging, current members,
redemption fact and the two reject tables.

Each table is a Parquet folder with a declared schema and partition column,
registered in the session catalog under a database so it can be queried by
name.  Raw records are VARIANT, so their fields can be queried by path.  An
insert that leaves out a load time gets the current one.  Creating is
idempotent; ``reset=True`` also empties the tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sinks import writes

# name -> (columns DDL, partition column)
LAYER_TABLES = {
    "raw_member_feed": (
        "source_file string, layout string, line_no bigint, raw_record variant, "
        "ingestion_ts timestamp_ntz DEFAULT localtimestamp(), "
        "load_batch_id string",
        "load_batch_id",
    ),
    "stg_member": (
        "layout string, member_id string, member_name string, tier_code string, dob date, enrollment_date date, "
        "flight_date date, country string, individual_or_corporate string, agent_name string, state string, "
        "post_code bigint, active_member string, age bigint, stale_member boolean, source_file string, "
        "line_no bigint, ingestion_ts timestamp_ntz, batch_id string",
        "batch_id",
    ),
    "dim_member_current": (
        "member_id string NOT NULL, member_name string NOT NULL, enrollment_date date NOT NULL, flight_date date, "
        "tier_code string, agent_name string, state string, country string, post_code bigint, dob date, "
        "active_member string, age bigint, stale_member boolean, updated_ts timestamp_ntz",
        None,
    ),
    "fact_redemption": (
        "member_id string NOT NULL, txn_id string NOT NULL, txn_date date, partner string, miles_redeemed bigint, "
        "status string, ingestion_ts timestamp_ntz DEFAULT localtimestamp(), feed_date date NOT NULL",
        "feed_date",
    ),
    "dq_member_reject": (
        "member_id string, source_file string, rejection_reason string, raw_payload variant, "
        "rejected_ts timestamp_ntz DEFAULT localtimestamp(), batch_id string",
        "batch_id",
    ),
    "dq_redemption_reject": (
        "member_id string, txn_id string, rejection_reason string, "
        "rejected_ts timestamp_ntz DEFAULT localtimestamp(), batch_id string",
        "batch_id",
    ),
}


def create_layer_tables(spark: SparkSession, root: str, database: str = "tierline", reset: bool = False) -> DataFrame:
    """Create (with ``reset`` also empty) the layer tables under ``root``.

    Returns one row per table column: table_name, column_name, data_type,
    nullable, is_partition.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for name, (cols, part) in LAYER_TABLES.items():
        parted = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet{parted} LOCATION '{root}/{name}'"
        )
    if reset:
        empty(spark, database)
    rows = []
    for name in LAYER_TABLES:
        for c in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, c.name, c.dataType, c.nullable, c.isPartition))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, nullable boolean, is_partition boolean"
    )


def _insert(rows: DataFrame, table: str, mode: str, overwrite: str = "static") -> None:
    # Inserts into tables take the way of overwriting partitions from the session alone.
    conf, key = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(key)
    conf.set(key, overwrite)
    try:
        rows.write.mode(mode).insertInto(table)
    finally:
        conf.set(key, before)


def empty(spark: SparkSession, database: str) -> None:
    """Remove all rows of the layer tables with their files."""
    for name in LAYER_TABLES:
        # Dropping a table with a location would leave its files.
        _insert(spark.createDataFrame([], spark.table(f"{database}.{name}").schema), f"{database}.{name}", "overwrite")


def fill(rows: DataFrame, database: str, name: str, replace: str = "all") -> None:
    """Write the table's columns of ``rows`` into it, replacing ``all`` that it
    holds, only the ``partitions`` that the rows have, or ``none``."""
    _, partition = LAYER_TABLES[name]
    rows = rows.select(*table_columns(name))
    if partition:
        rows = writes.rebalanced(rows, partition)
    _insert(rows, f"{database}.{name}", "append" if replace == "none" else "overwrite", "dynamic" if replace == "partitions" else "static")


def table_columns(name: str) -> list:
    cols, _ = LAYER_TABLES[name]
    return [c.strip().split(" ")[0] for c in cols.split(",")]


def conform(df: DataFrame, name: str, allow_new_columns: bool = False, defaults=None) -> DataFrame:
    """Cast and order a frame to a layer table's columns.

    Missing columns take ``defaults`` (column -> value) or NULL; columns the
    table lacks are refused unless ``allow_new_columns``, in which case they
    are kept after the table's columns.
    """
    defaults = defaults or {}
    spec, _ = LAYER_TABLES[name]
    types = {}
    for c in spec.split(","):
        parts = c.strip().split(" ")
        types[parts[0]] = parts[1]
    extra = [c for c in df.columns if c not in types]
    if extra and not allow_new_columns:
        raise ValueError(f"columns {extra} are not in table {name}")
    out = []
    for c, t in types.items():
        if c in df.columns:
            out.append(F.col(c).cast(t).alias(c))
        else:
            out.append(F.lit(defaults.get(c)).cast(t).alias(c))
    return df.select(*out, *[F.col(c) for c in extra])
