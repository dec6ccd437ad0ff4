"""A corpus made ready for training, in five stages.

Each stage takes the session, the documents that the previous one kept and the
folder of the input tables, and returns the documents that go on; the last one
returns them packed.  ``run`` writes every stage as Parquet in the session's
shared folder and reads it again for the next.

All stages take null ids and texts, rows that landed twice, texts of any length
and empty tables.  A text that is null or empty goes through all of them but the
removal of copies, which leaves one row of each id.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from tierline.llm import language, latent_search, ngram_join, packing, word_repeats
from tierline.llm.batches import row_identity, written
from tierline.llm.tokens import tokenizer_file


def _as_documents(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with the columns of ``docs``; n_chars, if there, follows the text."""
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts under the identity of their row, as a doc_id may be null or
    stand for several texts."""
    return docs.select(row_identity().alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages of the labelled ones."""
    judged = language.score(docs, language.learn(docs), *docs.columns)
    return judged.where(~F.col("rejected")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return ngram_join.one_of_each(docs)


def own_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that stand elsewhere too, but for one copy of each; the
    rest of a text keeps its lines, and documents left without words go."""
    left = word_repeats.without_repeats(_by_row(docs), first_stays=True, own_space=True).where("n_removed > 0").select(F.col("doc_id").alias("_row"), "kept")
    changed = docs.withColumn("_row", row_identity()).join(left, "_row", "left").withColumn("text", F.coalesce("kept", "text"))
    return _as_documents(changed.where("kept is null or kept != ''"), docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = latent_search.find_passages(_by_row(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    contaminated = written(found.select(F.col("doc_id").alias("_row")).distinct(), "contaminated")
    return docs.withColumn("_row", row_identity()).join(contaminated, "_row", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("repeated_passages", own_passages),
    ("benchmark", no_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
