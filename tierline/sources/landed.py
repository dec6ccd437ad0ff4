"""Access to landed tables stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

MEMBER_TABLES = {
    "usa": "members_usa",
    "aus": "members_aus",
    "ind": "members_ind",
    "formal": "members_formal",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table.  Column pruning and filters reach the Parquet
    scan because everything downstream is declarative."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_member_tables(spark: SparkSession, folder: str, layouts=None) -> dict:
    """The landed member tables keyed by layout name."""
    names = layouts or tuple(MEMBER_TABLES)
    return {k: read_table(spark, folder, MEMBER_TABLES[k]) for k in names}
