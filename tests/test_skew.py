"""Hot-key splitting gives exactly the plain join's rows, NULL keys included."""

import pytest
from pyspark.sql import functions as F

from tierline.operators.skew import hot_keys, join_spreading_hot_keys
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def skewed(spark):
    # One key holds a third of the rows; some keys are NULL or unmatched.
    left = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 50 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 400).cast("string"))).alias("key"),
        F.col("id").alias("v"),
    )
    right = spark.range(0, 300).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"), (F.col("id") * 10).alias("w")
    ).unionByName(spark.createDataFrame([("hot", -1)], "key string, w long"))
    return left, right


def test_hot_keys_found(skewed):
    left, _ = skewed
    assert list(hot_keys(left, "key")) == ["hot"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(skewed, how):
    left, right = skewed
    got = join_spreading_hot_keys(left, right, "key", how)
    want = left.join(right, "key", how)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)
