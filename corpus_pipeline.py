"""Corpus pipeline from raw documents to token shards: filter, dedupe, decontaminate, mix, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and the benchmark. Every stage except the last returns the retained rows with their input
columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import flag_contaminated
from tillflow.llm.frames import read_table
from tillflow.llm.mixing import plan_mix
from tillflow.llm.near_duplicates import drop_near_duplicates
from tillflow.llm.queries import (
    SOURCE_WEIGHTS,
    fit_corpus_toxicity_model,
    export_tokens,
)
from tillflow.llm.toxicity import score_toxicity
from tillflow.storage.scratch import IterationWorkspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents the compression model scores below 0.5, treating null text as empty."""
    scored_df = score_toxicity(
        _pack_rows(docs), fit_corpus_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter("predicted = 0").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each group.

    Near-duplicates share at least 80% of their five-word shingles. Empty documents are kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text are kept."""
    flagged_df = flag_contaminated(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Empty documents are dropped."""
    return plan_mix(docs, SOURCE_WEIGHTS).documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token shards and return each row's position, length and checksum in them."""
    return export_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each stage's output to Parquet and reading it back."""
    workspace = IterationWorkspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the text plus the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("document"))
