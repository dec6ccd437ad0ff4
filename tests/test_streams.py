"""Streams store each micro-batch by itself; folding changes no result."""

import glob

from tests.compare import rows_of_spark
from tierline.operators.redemptions import flatten_variant
from tierline.sinks.workspace import run_folder
from tierline.streaming import redemptions as stream
from tierline.streaming.epochs import EpochStore


def test_folding_and_replays_change_nothing(spark):
    store = EpochStore(spark, run_folder(spark, "test_epochs"), "k int, v int")
    rows = lambda *x: spark.createDataFrame(x, "k int, v int")
    best = lambda frame: frame.groupBy("k").agg({"v": "min"}).toDF("k", "v")
    assert store.read().isEmpty()
    store.fold(best)
    store.append(rows((1, 5), (2, 7)), 0)
    store.append(rows((1, 3)), 1)
    store.append(rows((1, 3)), 1)  # replayed
    assert rows_of_spark(best(store.read())) == [(1, 3), (2, 7)] and store.read().count() == 3
    store.fold(best)
    assert rows_of_spark(store.read()) == [(1, 3), (2, 7)]
    store.append(rows((2, 1), (3, 9)), 2)
    assert rows_of_spark(best(store.read())) == [(1, 3), (2, 1), (3, 9)]
    store.fold(best)
    assert rows_of_spark(store.read()) == [(1, 3), (2, 1), (3, 9)]


def test_line_stream_goes_on_after_folding(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/redemption_json.parquet")
    landing, root = run_folder(spark, "test_lines"), run_folder(spark, "test_line_stream")
    late = lines.where("line_no % 2 = 0")
    late.repartition(2).write.mode("append").parquet(landing)
    stream.run_line_stream(spark, landing, root, f"{root}/_checkpoint", max_files_per_trigger=1)
    stream.fold_line_stream(spark, root)
    before = {f: open(f, "rb").read() for f in glob.glob(f"{root}/fact_first_copy/**/*.parquet", recursive=True)}
    lines.where("line_no % 2 = 1").repartition(1).write.mode("append").parquet(landing)
    found = stream.run_line_stream(spark, landing, root, f"{root}/_checkpoint")
    assert rows_of_spark(found) == rows_of_spark(stream.first_copies(flatten_variant(lines)).select(*found.columns))
    # The new micro-batch left all earlier files as they were.
    assert before and all(open(f, "rb").read() == data for f, data in before.items())
