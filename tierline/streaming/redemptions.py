"""Partner JSON lines as a stream into a fact holding the first copy of each
transaction id.

Every micro-batch flattens its lines by path, reduces them to the first copy
per transaction id (a partial ``min`` aggregate over the copy order), and
appends these under its own number.  Readers keep, per id, whichever stored copy
comes first, so neither the order of arrival nor a replayed micro-batch matters
and late files are simply added (no watermark drops them).  ``fold_line_stream``
reduces what is stored as a separate job.  Lines that are not JSON objects are
set aside per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import redemptions
from tierline.streaming.epochs import EpochStore

LANDED_LINE_SCHEMA = "source_file string, line_no bigint, ingestion_ts timestamp_ntz, value string"

FIRST_COPY_COLUMNS = (
    "txn_id", "member_id", "feed_date", "txn_date", "partner", "miles_redeemed", "status", "source_file", "line_no",
)

_STORED_SCHEMA = (
    "txn_id string, ingestion_ts timestamp_ntz, source_file string, line_no bigint, pos int, member_id string, "
    "feed_date date, txn_date date, partner string, miles_redeemed bigint, status string"
)

_ORDER = ("ingestion_ts", "source_file", "line_no", "pos")
_PAYLOAD = ("member_id", "feed_date", "txn_date", "partner", "miles_redeemed", "status")


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per txn_id: the copy first under (ingestion_ts, source_file,
    line_no, position); ties are exact copies and interchangeable."""
    best = rows.groupBy("txn_id").agg(
        F.min(F.struct(*[F.col(c) for c in _ORDER], *[F.col(c) for c in _PAYLOAD])).alias("b")
    )
    return best.select("txn_id", *[F.col(f"b.{c}").alias(c) for c in (*_ORDER, *_PAYLOAD)])


def _store(spark: SparkSession, root: str) -> EpochStore:
    return EpochStore(spark, f"{root}/fact_first_copy", _STORED_SCHEMA)


def line_batch_writer(store: EpochStore, root: str):
    def apply(batch: DataFrame, epoch: int) -> None:
        redemptions.corrupt_lines(batch).write.mode("overwrite").parquet(f"{root}/corrupt_lines/epoch={epoch}")
        store.append(first_copies(redemptions.flatten_variant(batch)), epoch)

    return apply


def run_line_stream(spark: SparkSession, folder: str, root: str, checkpoint: str,
                    max_files_per_trigger: int = 0) -> DataFrame:
    """Consume every landed line file available now; return the fact."""
    store = _store(spark, root)
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(folder).writeStream.foreachBatch(line_batch_writer(store, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return first_copies(store.read()).select(*FIRST_COPY_COLUMNS)


def fold_line_stream(spark: SparkSession, root: str) -> None:
    """Reduce what the stream has stored to one row per transaction id."""
    _store(spark, root).fold(first_copies)
