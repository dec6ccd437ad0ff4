"""The corpus operators applied to whole tables with production settings.

Each function takes the session and the folder that holds the tables.
"""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tierline.llm import byte_repeats, filter_audit, language, latent_search, ngram_join, outliers, packing, page_text, ranked_search, token_counts, token_files, warc, word_repeats
from tierline.llm.batches import written
from tierline.llm.tokens import tokenizer_file
from tierline.sinks.workspace import run_folder


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into byte-plane files and describe each document
    as read back: where its ids start, how many there are, and their CRC-32."""
    out = run_folder(spark, "token_files")
    index = token_files.write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), out, tokenizer_file())
    return token_files.read_token_files(index, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and say where each
    piece of a document went."""
    pieces = packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as whole-file gzip streams, normalise them into single
    records with revisits for repeated payloads, and read every record back."""
    out = run_folder(spark, "web_archive")
    records = warc.write_crawl(spark.read.parquet(f"{folder}/pages.parquet"), out)
    offsets = warc.normalise(warc.revisits(records), out)
    return warc.read_records(offsets, out).drop("payload")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without its site's recurring parts."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    templates = written(page_text.site_templates(pages), "site_templates")
    return page_text.extract(pages, templates).withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, the fixed quality rules, and whether it is
    kept among the documents of its language and source."""
    judged = outliers.judge(spark.read.parquet(f"{folder}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with models learnt from the
    labelled ones outside the held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out)
    models = language.learn(docs.where(~F.col("held_out")))
    return language.score(docs, models, "doc_id", "held_out")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents the bytes of strings of 100 bytes that stand
    earlier in the corpus, and describe what is left of each."""
    left = byte_repeats.without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents the windows of 35 words that stand anywhere
    else in the corpus, and describe what is left of each."""
    left = word_repeats.without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose sets of five-word shingles have a Jaccard
    similarity of 0.75 or more."""
    return ngram_join.similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def benchmark_passages_found(spark: SparkSession, folder: str) -> DataFrame:
    """Find every document that holds a passage of the benchmark, as it stands
    or reworded, with the place of the passage."""
    return latent_search.find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each language, step by step in
    every order, and each filter's fair share of it."""
    return filter_audit.audit(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def best_documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return ranked_search.search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every document, and tell which exceed a context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_prefixes(spark.read.parquet(f"{folder}/documents.parquet"), model, "doc_id")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
