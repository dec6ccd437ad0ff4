"""Rows of a stream stored one micro-batch at a time.

A micro-batch only writes its own rows, under its number, so its cost does not
grow with what is stored, and a replayed one rewrites the same folder.  Readers
combine all folders.  Now and then, apart from the stream, ``fold`` combines what
there is into one folder, from which readers then start.

The numbers come from the stream's checkpoint: a stream that starts over with a
new checkpoint needs a new ``root`` as well.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tierline.sinks.writes import finished_folders


class EpochStore:
    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def append(self, rows: DataFrame, epoch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch}")

    def _folders(self) -> tuple:
        """``(last folded micro-batch, folders to read, last micro-batch)``."""
        def numbered(kind: str) -> dict:
            found = [(re.search(rf"/{kind}=(\d+)$", f), f) for f in finished_folders(self.spark, f"{self.root}/{kind}=*")]
            return {int(m[1]): f for m, f in found if m}

        epochs, folds = numbered("epoch"), numbered("folded")
        through = max(folds, default=-1)
        later = [epochs[e] for e in sorted(epochs) if e > through]
        return through, ([folds[through]] if folds else []) + later, max(epochs, default=-1)

    def read(self) -> DataFrame:
        """Everything stored, not yet combined."""
        _, folders, _ = self._folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def fold(self, combine) -> None:
        """Store ``combine(rows)`` in place of all rows up to the last finished
        micro-batch.  Combining must give the same whether rows are combined at
        once or in steps.  Until the new folder is complete readers use the old
        ones, so a stopped fold does no harm and can be repeated."""
        through, folders, last = self._folders()
        if last > through:
            rows = self.spark.read.schema(self.schema).parquet(*folders)
            combine(rows).write.mode("overwrite").parquet(f"{self.root}/folded={last}")
