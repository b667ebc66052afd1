"""Test training the compression-based toxicity model on labelled texts and scoring unseen ones."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import abusive, documents, prose
from tests.making import make_df
from tillflow.llm.compression_model import CompressionModel
from tillflow.llm.toxicity import fit_toxicity, score_toxicity


def test_classifies_unseen_documents(spark):
    rng = random.Random(5)
    texts = [
        (abusive if n % 5 == 0 else prose)(rng, rng.randint(80, 300))
        for n in range(400)
    ]
    long_text = prose(rng, 40_000)
    texts += [
        f"{long_text} {abusive(rng, 200)}",
        long_text,
        None,
        "",
        "\U0001f600" * 500,
    ]
    texts.append("GROBNIK! Twonkle.")
    docs_df = documents(spark, *enumerate(texts), (0, texts[0]), (None, texts[1]))
    labels = [
        *((n, int(n % 5 == 0)) for n in range(250)),
        (0, 1),
        (300, None),
        (None, 1),
        (402, 1),
    ]
    model = fit_toxicity(docs_df, make_df(spark, "doc_id bigint, toxic int", *labels))

    scored_df = score_toxicity(docs_df, model)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)
    rows = scored_df.select("doc_id", "score", "predicted").collect()
    assert len(rows) == len(texts) + 2
    assert {row.doc_id for row in rows if row.predicted} == set(range(0, len(texts), 5))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (402, 403)}) == 1


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        CompressionModel, "fit", lambda texts, toxic, _: (texts.to_pylist(), toxic)
    )
    docs_df = documents(
        spark, *((n, f"{n:02d}" * (50 if n % 2 else 1)) for n in range(40))
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    _, is_toxic = fit_toxicity(docs_df, labels_df, max_rows=5, max_bytes=350)
    assert (is_toxic.sum(), (~is_toxic).sum()) == (3, 5)


@pytest.mark.parametrize("labels", [[], [False], [False, False, False]])
def test_predicts_non_toxic_without_positive_examples(labels):
    texts = pa.array(["some words"] * len(labels), pa.string())
    model = CompressionModel.fit(texts, np.array(labels, bool), np.ones(len(labels)))
    assert (model.scores(pa.array(["some words", "", None])) < 0.5).all()
