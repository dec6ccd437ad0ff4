"""Joins that spread hot keys over many tasks.

The redemption fact is skewed on member_id: a pooled corporate account can
carry a large share of all rows, and a plain shuffle join would send all of
them to one task.  Hot keys are found in one bounded-memory pass with a
frequent-items sketch; there are at most ``2 / min_share`` of them.  Each hot
key gets ``ceil(share * partitions)`` salt values: its left rows are spread
over them by a hash of the row, and its single right row is repeated once
per salt value.  The join on (key, salt) then gives every task about
``rows / partitions`` rows however hot a key is, reads each side once, and
repeats at most ``partitions`` right rows per hot key.  Rows with a NULL key
match nothing, so they are spread over all tasks; other keys take salt 0.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01, tracked: int = 10000) -> dict:
    """Keys holding about ``min_share`` of the rows or more, with their
    estimated share (a bounded dict)."""
    k = int(round(2 / min_share))
    one = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    ).collect()[0]
    if not one["top"] or not one["n"]:
        return {}
    n = one["n"]
    return {
        t["item"]: t["count"] / n
        for t in one["top"]
        if t["item"] is not None and t["count"] >= n * min_share * 0.75
    }


def join_spreading_hot_keys(left: DataFrame, right: DataFrame, key: str, how: str, hot=None,
                            min_share: float = 0.01, partitions: int = None) -> DataFrame:
    """``left.join(right, key, how)`` for a ``right`` with one row per key,
    with hot keys of ``left`` salted over several tasks.  ``how`` is inner,
    left, left_semi or left_anti."""
    hot = hot_keys(left, key, min_share) if hot is None else dict(hot)
    if not hot and how in ("inner", "left_semi"):  # NULL keys drop out before the shuffle
        return left.join(right, key, how)
    if partitions is None:
        partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = F.lit(1)
    if hot:
        lookup = F.create_map(*[F.lit(x) for k, share in sorted(hot.items()) for x in (k, max(1, math.ceil(share * partitions)))])
        salts = F.coalesce(F.element_at(lookup, F.col(key)), F.lit(1))
    n_left = F.when(F.col(key).isNull(), F.lit(partitions)).otherwise(salts)
    spread = F.when(n_left > 1, F.pmod(F.xxhash64(*left.columns), n_left)).otherwise(0)
    salted_left = left.withColumn("_salt", spread.cast("int"))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), (salts - 1).cast("int"))))
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")
