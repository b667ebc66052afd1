"""Test the queries and the pipeline on full corpus directories, including an empty corpus."""

import html
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_matches_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, abusive, apply_word_edits, prose
from tillflow.llm import queries, queries_sql
from tillflow.llm.frames import read_table
from tillflow.llm.quotations import link_conversations

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")


def unquoted_turns(spark, data_dir: str):
    turns_df = read_table(spark, data_dir, "conversations")
    columns = (
        "turn AS message_id",
        "conv_id AS board",
        "turn AS sent_at",
        "role AS author",
        "text",
    )
    return link_conversations(turns_df.selectExpr(*columns))


QUERIES = {
    query.__name__: query
    for query in (
        corpus_pipeline.run,
        queries.word_pair_duplicates,
        queries.quality_verdicts,
        queries.source_mix,
        unquoted_turns,
        queries.token_digests,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.toxicity_scores,
        queries.page_texts,
        queries.pseudonymised_texts,
    )
}


@pytest.fixture(scope="module")
def empty_corpus(data_root, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for filename in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / filename).empty_table(),
            data_dir / filename,
        )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_corpus_returns_no_rows(name, empty_corpus, outcome):
    assert (
        outcome(lambda spark, name: QUERIES[name](spark, empty_corpus).collect()) == []
    )


def test_duplicate_groups_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    database = duckdb.connect()
    database.read_parquet(str(data_dir / "documents.parquet")).create_view("documents")
    groups_df = queries.word_pair_duplicates(spark, str(data_dir))
    assert_matches_sql(groups_df, database, queries_sql.WORD_PAIR_DUPLICATES)


def test_detects_held_out_toxic_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_page_texts_extracts_article_content(spark, data_root):
    data_dir, expected = data_root / "sf0.01", {}
    for page in pq.read_table(data_dir / "pages.parquet").to_pylist():
        article = re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert (
        dict(queries.page_texts(spark, str(data_dir))["page_id", "text"].collect())
        == expected
    )


def write_synthetic_corpus(data_dir: Path) -> None:
    """Write a corpus with known toxic, duplicate and contaminated documents.

    IDs below 40 are toxic, 200 and 201 are exact and near duplicates of 199, 202 contains a
    benchmark item, and 41 appears twice.
    """
    rng = random.Random(18)
    benchmark_text = prose(rng, 40)
    texts = [(abusive if doc_id < 40 else prose)(rng, 200) for doc_id in range(200)]
    texts += [
        texts[199],
        apply_word_edits(rng, texts[199], 1),
        f"{prose(rng, 90)} {benchmark_text}",
        None,
        "",
    ]
    doc_ids = [*range(len(texts)), 41]
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": [texts[doc_id] for doc_id in doc_ids],
            "source": ["a" if doc_id % 4 else None for doc_id in doc_ids],
            **{name: ["extra"] * len(doc_ids) for name in CONFLICTING_COLUMNS},
        },
        "labels": {
            "doc_id": range(200),
            "toxic": [int(doc_id < 40) for doc_id in range(200)],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")


def test_pipeline_applies_each_stage(spark, tmp_path, monkeypatch):
    write_synthetic_corpus(tmp_path)
    input_ids = {}

    def spy_on_stage(name, stage):
        def record_and_run(session, docs_df, data_dir):
            assert docs_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
            input_ids[name] = sorted(row.doc_id for row in docs_df.collect())
            return stage(session, docs_df, data_dir)

        return name, record_and_run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    output_rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert input_ids["near_duplicates"] == sorted([41, *range(40, 205)])
    assert input_ids["decontamination"] == [*range(40, 200), 202, 203, 204]
    assert input_ids["mixing"] == [*range(40, 200), 203, 204]
    assert [row.doc_id for row in output_rows] == input_ids["tokens"]
    assert sum(doc_id % 4 == 0 for doc_id in input_ids["tokens"]) == pytest.approx(
        160 * 2 / 3, abs=1
    )
