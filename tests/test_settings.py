"""Results that must not depend on session settings or on odd feed lines."""

from pyspark.sql import functions as F

from tierline.operators import redemptions
from tierline.plans import queries
from tierline.sinks import tables, writes
from tierline.sinks.versioned import VersionedTable


def test_merge_under_another_partition_setting_keeps_one_row_per_key(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    members = spark.range(200).select(F.col("id").cast("string").alias("member_id"), F.lit(1).alias("v"))
    try:
        table = VersionedTable(spark, str(tmp_path / "dim"), bucket_key="member_id")
        path = table.publish(members)
        spark.sql(f"DROP TABLE {table._table_name(path)}")  # as in a new session
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        stored = VersionedTable(spark, str(tmp_path / "dim"), bucket_key="member_id").read()
        merged = stored.join(members.withColumnRenamed("v", "new"), "member_id", "full_outer")
        assert merged.count() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_snapshot_replaces_old_partitions_under_dynamic_overwrite(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for country in ("USA", "IND"):
            writes.write_snapshot(spark.createDataFrame([("1", country)], "member_id string, country string"), str(tmp_path / "s"), "country")
        assert [r.country for r in spark.read.parquet(str(tmp_path / "s")).collect()] == ["IND"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_lines_must_be_one_whole_object(spark):
    # Made-up lines, some of them deliberately damaged.
    txn = '{"redemptions":[{"txn_id":"RX1","miles_redeemed":%s}]}'
    lines = {txn % "7000": 7000, txn % '"7000"': 7000, txn % "7000.0": None, '{"a":1,"a":2,' + (txn % "5")[1:]: 5}
    broken = [txn % "1" + " junk", txn % "1" + txn % "2", txn % "1" + "}", "[1]", "", '{"a":1', '{"a":1},{"b":2}']
    rows = [(x, "f/20240101/a.json", k, None) for k, x in enumerate([*lines, "{}", *broken, None])]
    frame = spark.createDataFrame(rows, "value string, source_file string, line_no long, ingestion_ts timestamp")
    assert {r.value for r in redemptions.corrupt_lines(frame).collect()} == {*broken, None}
    found = {r.line_no: r.miles_redeemed for r in redemptions.flatten_variant(frame).collect()}
    assert found == dict(enumerate(lines.values()))


def test_reset_empties_the_tables(spark, tmp_path):
    name = f"reset_{tmp_path.name.replace('-', '_')}"
    tables.create_layer_tables(spark, str(tmp_path), database=name)
    for table in tables.LAYER_TABLES:
        row = spark.range(1).select(*[F.lit("20240101" if c in ("batch_id", "feed_date") else None).cast(t).alias(c) for c, t in spark.table(f"{name}.{table}").dtypes])
        row = row.withColumns({c: F.to_date(F.lit("2024-01-01")) for c, t in row.dtypes if t == "date"})
        row.write.mode("append").insertInto(f"{name}.{table}")
        assert spark.table(f"{name}.{table}").count() == 1
    tables.create_layer_tables(spark, str(tmp_path), database=name, reset=True)
    assert all(spark.table(f"{name}.{table}").count() == 0 for table in tables.LAYER_TABLES)


def test_feed_lag_counts_from_the_folder_date(spark, tmp_path):
    rows = [("p/20240315/a.json", "2024-03-16 01:00:05.9"), ("p/20240315/a.json", "2024-03-20 00:00:00"), ("p/20240315/b.json", "2024-03-14 23:59:59.5"), ("p/20241399/c.json", "2024-03-14 00:00:00")]
    frame = spark.createDataFrame(rows, "source_file string, t string").withColumn("ingestion_ts", F.to_timestamp_ntz("t"))
    frame.withColumns({"line_no": F.lit(1), "value": F.lit("x")}).write.parquet(str(tmp_path / "redemption_json.parquet"))
    found = {r.source_file: r.lag_seconds for r in queries.partner_feed_lag(spark, str(tmp_path)).collect()}
    assert found == {"p/20240315/a.json": 90005, "p/20240315/b.json": -1, "p/20241399/c.json": None}
