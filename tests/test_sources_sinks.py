"""File readers and writers on small files the tests build."""

import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tierline.sinks.compaction import compact
from tierline.sinks.versioned import VersionedTable
from tierline.sinks.workspace import run_folder
from tierline.sources.csv_feed import scan_member_files
from tierline.sources.json_feed import read_redemption_files

USA_HEADER = "unique_id,member_name,tier_type,date_of_birth,date_of_enrollment,date_of_flight"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_keeps_text_and_numbers_lines(spark):
    d = tempfile.mkdtemp(prefix="tierline-csv-")
    # Made-up member rows with padding, quotes, commas and Unicode.
    write(d, "a.csv", USA_HEADER + '\n1, Ann ,"PLT, x",NULL,2020-01-01,\n2,"Bo ""B""",gld,,2021-13-13,\n3,Zoë,SLV,,,\n')
    write(d, "b.csv", USA_HEADER + "\n9,Cy,GLD,,2020-01-01,2020-02-01\n")
    rows = {(os.path.basename(r["source_file"]), r["line_no"]): r for r in scan_member_files(spark, d, "usa").collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2)}
    assert rows[("a.csv", 2)]["member_name"] == " Ann " and rows[("a.csv", 2)]["tier_type"] == "PLT, x"
    assert rows[("a.csv", 3)]["member_name"] == 'Bo "B"' and rows[("a.csv", 4)]["member_name"] == "Zoë"
    assert rows[("a.csv", 2)]["date_of_birth"] == "NULL"


def test_csv_records_of_several_lines_in_split_files(spark):
    # Made-up names with line breaks, quotes and separators inside.
    names = ["Ann", 'Bo "B"', "Cy\nof\n\nTown", "", "D,E", "F\r\nG", '"\n"', "H" * 90, "\n", "Ida"] * 12
    d, line, want, text = tempfile.mkdtemp(prefix="tierline-csv-"), 2, [], USA_HEADER + "\n"
    for k, name in enumerate(names):
        record = f'{k},"' + name.replace('"', '""') + f'",GLD,,"x{k}\ny",\n'
        want.append((line, str(k), name or None, f"x{k}\ny"))
        text, line = text + record, line + record.count("\n")
    write(d, "a.csv", text)
    write(d, "b.csv", USA_HEADER + "\r\n1,Cy,GLD,,,\r\n")
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(c) for c in sizes]
    try:
        for size in ("70", "100000"):
            for c in sizes:
                spark.conf.set(c, size)
            found = scan_member_files(spark, d, "usa").select("line_no", "unique_id", "member_name", "date_of_enrollment", "source_file").collect()
            assert sorted(tuple(r)[:4] for r in found if r.source_file.endswith("a.csv")) == want
            assert [tuple(r)[:3] for r in found if r.source_file.endswith("b.csv")] == [(2, "1", "Cy")]
    finally:
        for c, value in zip(sizes, before):
            spark.conf.set(c, value)


def test_csv_with_an_open_quote_is_refused(spark):
    d = tempfile.mkdtemp(prefix="tierline-csv-")
    write(d, "a.csv", USA_HEADER + '\n1,"A,PLT,,,\n2,B,PLT,,,\n')
    with pytest.raises(Exception, match="never closed"):
        scan_member_files(spark, d, "usa").collect()


def test_csv_with_foreign_header_is_refused(spark):
    d = tempfile.mkdtemp(prefix="tierline-csv-")
    write(d, "a.csv", USA_HEADER + "\n1,A,PLT,,,\n")
    write(d, "b.csv", "id,name,tier_code,enrollment_date,flight_date\n1,A,PLT,,\n")
    with pytest.raises(Exception):
        scan_member_files(spark, d, "usa").collect()


DOC = '{"member_id": "%s", "feed_date": "20240101", "redemptions": %s}'


def test_json_lines_and_arrays_with_corrupt_records(spark):
    lines = tempfile.mkdtemp(prefix="tierline-jsonl-")
    # Made-up documents, one truncated and one markup line.
    write(lines, "a.jsonl", "\n".join([
        DOC % ("1", '[{"txn_id": "RX1", "miles_redeemed": 100}]'),
        DOC % ("2", "null"),
        '{"member_id": "3", "feed_da',
        "<!-- upstream gateway error -->",
        DOC % ("4", "[]"),
    ]) + "\n")
    docs, corrupt = read_redemption_files(spark, lines)
    assert sorted(r["member_id"] for r in docs.collect()) == ["1", "2", "4"]
    assert sorted(r["corrupt_record"] for r in corrupt.collect()) == [
        '<!-- upstream gateway error -->', '{"member_id": "3", "feed_da']
    arrays = tempfile.mkdtemp(prefix="tierline-jsona-")
    write(arrays, "a.json", "[\n" + ",\n".join([
        '{\n  "member_id": "1",\n  "feed_date": "20240101",\n  "redemptions": [\n    {"txn_id": "RX1"}\n  ]\n}',
        DOC % ("2", "null"),
    ]) + "\n]\n")
    docs, corrupt = read_redemption_files(spark, arrays, multiline=True)
    got = sorted((r["member_id"], r["redemptions"] is None) for r in docs.collect())
    assert got == [("1", False), ("2", True)] and corrupt.count() == 0


def test_compaction_bounds_files_and_keeps_rows(spark):
    src = f"{run_folder(spark, 'test_compact')}/src"
    rows = spark.range(0, 1000).select(
        F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.col("id") % 3).alias("day"),
        F.col("id").alias("v"),
    )
    rows.repartition(25).write.partitionBy("day").parquet(src)
    dst = f"{run_folder(spark, 'test_compact')}/dst"
    out = compact(spark, src, dst, "day", "v long, day int", max_rows=70)
    assert sorted(out.select("v", "day").collect()) == sorted(rows.select("v", "day").collect())
    counts = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
    for day, n in counts.items():
        folder = f"day={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
        files = glob.glob(os.path.join(dst.replace("file:", ""), folder, "*.parquet"))
        assert 1 <= len(files) <= math.ceil(n / 70), (day, len(files))


def test_versioned_table_reads_latest_complete_version(spark):
    store = VersionedTable(spark, f"{run_folder(spark, 'test_versions')}/dim")
    assert store.current_path() is None
    store.publish(spark.createDataFrame([("1", "a")], "member_id string, v string"))
    store.publish(spark.createDataFrame([("1", "b"), ("2", "c")], "member_id string, v string"))
    assert sorted(tuple(r) for r in store.read().collect()) == [("1", "b"), ("2", "c")]
