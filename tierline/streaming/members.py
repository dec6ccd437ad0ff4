"""Member files as a stream into the current-member dimension.

Each layout's landing folder is a file stream (Parquet files holding the
landed rows with their landing columns).  The four streams are staged and
unioned into one stream; every micro-batch

* writes its flagged rows to the quarantine under ``epoch=<id>`` (overwrite,
  so a replayed micro-batch rewrites the same folder instead of adding rows),
* appends each member's best eligible row under its own number.

Readers pick the best row of each member over the stored dimension and all
micro-batches; ``fold_member_stream`` does so once for all that there are, as a
separate job.

The stream's checkpoint records which files were consumed, so a restart
neither skips nor repeats files; a micro-batch replayed after a failure is
harmless because both writes are idempotent.  Late or re-delivered files need
no watermark: the ranking uses business dates, not arrival time.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators import dimension, quality, staging
from tierline.operators.layouts import LAYOUTS
from tierline.operators.ranking import descending, top_per_key
from tierline.streaming.epochs import EpochStore

LANDED_MEMBER_SCHEMAS = {
    name: ", ".join([f"`{c}` string" for c in lay.columns]
                    + ["source_file string", "load_batch_id string", "line_no bigint", "ingestion_ts timestamp_ntz"])
    for name, lay in LAYOUTS.items()
}


def staged_stream(spark: SparkSession, folders: dict, as_of, max_files_per_trigger: int = 0) -> DataFrame:
    """One streaming frame of staged rows from per-layout landing folders."""
    parts = []
    for layout, folder in folders.items():
        reader = spark.readStream.schema(LANDED_MEMBER_SCHEMAS[layout])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        parts.append(staging.stage_layout(reader.parquet(folder), layout, as_of, keep_raw=True))
    return reduce(DataFrame.unionByName, parts)


def _best(states: DataFrame) -> DataFrame:
    return top_per_key(states, "member_id", descending(dimension.STATE_ORDER))


def _store(spark: SparkSession, root: str, current: DataFrame) -> EpochStore:
    return EpochStore(spark, f"{root}/dim_state", dimension.state_from_current(current).schema)


def member_batch_writer(store: EpochStore, root: str, as_of):
    """The ``foreachBatch`` function: quarantine and append."""
    def apply(batch: DataFrame, epoch: int) -> None:
        flagged = quality.with_flags(batch, as_of)
        flagged.where(quality.any_flag()).select(
            "layout", "source_file", "line_no", "ingestion_ts", "batch_id", "member_id",
            quality.reasons().alias("rejection_reason"), F.col("raw_record").alias("raw_payload"),
        ).write.mode("overwrite").parquet(f"{root}/member_rejects/epoch={epoch}")
        store.append(dimension.candidates_from_staged(quality.eligible(batch, as_of)), epoch)

    return apply


def run_member_stream(spark: SparkSession, folders: dict, current: DataFrame, root: str, checkpoint: str,
                      as_of, max_files_per_trigger: int = 0) -> DataFrame:
    """Consume every file available now and return the dimension (rebuilt
    columns).  Rerunning with the same checkpoint resumes where the previous run
    stopped."""
    store = _store(spark, root, current)
    query = (
        staged_stream(spark, folders, as_of, max_files_per_trigger)
        .writeStream.foreachBatch(member_batch_writer(store, root, as_of))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    states = dimension.state_from_current(current).unionByName(store.read())
    return dimension.finalize_state(_best(states), as_of)


def fold_member_stream(spark: SparkSession, current: DataFrame, root: str) -> None:
    """Reduce what the stream has stored to one row per member, so that readers
    need not go through every micro-batch."""
    _store(spark, root, current).fold(_best)
