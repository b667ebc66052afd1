"""Test text statistics against plain Python, and robust estimation with injected outliers."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpus import WORD_PATTERN, documents, prose
from tests.making import make_df
from tillflow.llm.quality import evaluate_quality, compute_text_statistics
from tillflow.llm.robust import RobustCovariance, chi_square_quantile


def compute_text_stats(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols, n_uppercase = len(re.findall("[#*$%&|<>]", text)), sum(
        map(str.isupper, text)
    )
    n_chars = sum(map(len, words))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        n_chars,
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        len(lines),
        n_uppercase,
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(8)
    fragments = [
        "a",
        "a ",
        "b ",
        "É ",
        "\n",
        "a b\n",
        "\r",
        "\t",
        "\xa0",
        "\U0001f600",
        "#|",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "a a a a", "a " * 30_000, prose(rng, 30_000)]
    stats_df = compute_text_statistics(documents(spark, *enumerate(texts)), "doc_id")
    assert_rows(
        stats_df,
        *((n, *compute_text_stats(text or "")) for n, text in enumerate(texts)),
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = chi_square_quantile(0.975, 2), chi_square_quantile(0.999, 5)
    assert quantiles == pytest.approx((7.378, 20.515), abs=1e-3)


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(9)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([0, 0], covariance, 2000)
    points = np.vstack([inliers, rng.normal([3, -3], 0.8, (1000, 2))])
    rows = [
        (key, x + shift, y + shift)
        for key, shift in ((None, 0), ("b", 5))
        for x, y in points.tolist()
    ]
    vectors_df = make_df(
        spark, "k string, x double, y double", *rows, ("alone", 1.0, 1.0)
    )
    estimator = RobustCovariance(["k"], {"x": 0.01, "y": 0.01})
    estimates_df = estimator.fit(vectors_df)

    fitted = {row.k: row for row in estimates_df.collect()}
    for key, mean in ((None, 0), ("b", 5), ("alone", 1)):
        assert (fitted[key].mean_0, fitted[key].mean_1) == pytest.approx(
            [mean] * 2, abs=0.1
        )
    estimate = fitted[None]
    cholesky = np.array(
        [[estimate.factor_0_0, 0], [estimate.factor_1_0, estimate.factor_1_1]]
    )
    np.testing.assert_allclose(cholesky @ cholesky.T, covariance, atol=0.15)
    scored_rows = (
        estimator.with_distance(vectors_df.filter("k IS NULL"), estimates_df)
        .drop("k")
        .collect()
    )
    residuals = np.array(scored_rows)[:, :2] - (estimate.mean_0, estimate.mean_1)
    expected = np.linalg.norm(np.linalg.solve(cholesky, residuals.T), axis=0)
    np.testing.assert_allclose(
        [row.distance for row in scored_rows], expected, atol=0.01
    )


def test_quality_filter_rejects_per_source_outliers(spark):
    rng = random.Random(10)

    def generate_table_text() -> str:
        return prose(rng, 200).replace(" ", " | ")

    valid_docs = [
        *((prose(rng, rng.randint(50, 600)), "en", "web") for _ in range(80)),
        *((generate_table_text(), "en", "tables") for _ in range(40)),
        *((prose(rng, 200), None, source) for source in (None, *"abcdefghijklmnop")),
        (prose(rng, 30_000), "en", "web"),
        (f"{prose(rng, 13)}\n" * 2 + prose(rng, 70), "en", "web"),
    ]
    low_quality_texts = [
        generate_table_text(),
        prose(rng, 200).upper(),
        " ".join(prose(rng, 9).replace(" ", "") for _ in range(100)),
        *(prose(rng, 49), f"{prose(rng, 30)}\n" * 5, "", None),
    ]
    rows = [(n, *row) for n, row in enumerate(valid_docs)] + [
        (None, *valid_docs[0]),
        (0, *valid_docs[0]),
    ]
    rows += [(-1 - n, text) for n, text in enumerate(low_quality_texts)] + [
        (-99, generate_table_text(), None, "rare")
    ]
    quality_df = evaluate_quality(documents(spark, *rows)).select(
        "doc_id", "kept", "base_failed"
    )
    assert_rows(
        quality_df, *((n, n is None or n >= 0, n in (-4, -5, -6, -7)) for n, *_ in rows)
    )
