"""Queries that run each operator with production settings over a full corpus table.

The corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.compression_model import CompressionModel
from tillflow.llm.decontamination import flag_contaminated
from tillflow.llm.frames import read_table
from tillflow.llm.main_text import extract_main_text
from tillflow.llm.mixing import cyclic_weights, plan_mix
from tillflow.llm.near_duplicates import MinHash, find_near_duplicate_groups
from tillflow.llm.passages import remove_repeated_passages
from tillflow.llm.quality import evaluate_quality
from tillflow.llm.surrogates import replace_personal_data
from tillflow.llm.token_files import (
    read_token_files,
    resolve_tokenizer_path,
    write_token_files,
)
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.storage.scratch import get_checkpoint_folder

TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])

# Spark config for the pseudonymisation secret. The default is public, so use it only for demos.
SURROGATE_KEY_SETTING = "spark.tillflow.surrogates.secret"
DEMO_SURROGATE_KEY = "trial"


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set, which no model is trained on."""
    return F.expr("crc32(binary(string(doc_id))) % 5 = 0")


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> CompressionModel:
    """Fit a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def export_tokens(docs: DataFrame) -> DataFrame:
    """Write token shards to a new checkpoint subdirectory and return a per-document summary."""
    spark = docs.sparkSession
    checkpoint_dir = get_checkpoint_folder(spark)
    path = checkpoint_dir / checkpoint_dir.fresh_name("tokens-")
    write_token_files(docs, path, resolve_tokenizer_path(TOKENIZER), EOS_TOKEN_ID)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export token shards and return each document's offset, token count and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for each document and flag outliers by language and source."""
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark contamination in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(docs, fit_corpus_toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix of up to three epochs."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.summary().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a word-bigram Jaccard similarity of at least 80%."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHash(shingle_words=2))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()
    return replace_personal_data(read_table(spark, data_dir, "documents"), secret_key)
