"""Quality filter that rejects documents with outlier text statistics for their language and source.

Implemented entirely in Spark SQL. The texts are read once, and only their statistics are shuffled.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import row_count
from tillflow.llm.robust import RobustCovariance, chi_square_quantile
from tillflow.llm.words import WORD_PATTERN, extract_words
from tillflow.operators.joins import skew_lookup_join
from tillflow.storage.scratch import Workspace, materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Feature name -> (SQL expression, minimum standard deviation per group). Square roots stabilise
# the variance of ratios. Repetition ratios are smoothed, since one repeated line is a large
# fraction of a short text. Length is excluded because a long text does not imply low quality.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.10),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.07),
    "repeated_lines": ("sqrt(n_dup_lines / (n_lines + 10))", 0.13),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 100))", 0.13),
}


def compute_text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and these counts for each ``text`` (all zero for null text).

    ``n_words``: words. ``word_chars``: characters in words. ``n_symbols``: any of ``#*$%&|<>``.
    ``n_capitals``: uppercase letters. ``n_lines``: lines containing a word. ``n_dup_lines``: such
    lines that duplicate an earlier one. ``n_repeat_words``: words covered by a repeated trigram.
    """
    tokenised_df = docs.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.coalesce("text", F.lit("")).alias("text"),
        extract_words("text").alias("words"),
    )
    n_trigrams = "greatest(size(words) - 2, 0)"
    trigram_fields = [f"slice(words, {start}, {n_trigrams})" for start in (1, 2, 3)]
    trigram_fields.append(f"slice(sequence(0, size(words)), 1, {n_trigrams})")
    trigram_schema = "array<struct<a string, b string, c string, at int>>"

    def equals_trigram_at(index_expr: str) -> str:
        return " AND ".join(
            f"run.{field} <=> get(runs, {index_expr}).{field}" for field in "cba"
        )

    repeats = f"filter(runs, (run, i) -> {equals_trigram_at('i - 1')} OR {equals_trigram_at('i + 1')})"
    repeated_positions = (
        f"flatten(transform({repeats}, run -> sequence(run.at, run.at + 2)))"
    )
    stat_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, r'[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"size(array_distinct({repeated_positions}))",
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    }
    return tokenised_df.selectExpr(
        "*",
        f"sort_array(CAST(arrays_zip({', '.join(trigram_fields)}) AS {trigram_schema})) AS runs",
        rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN.removesuffix('+')}') AS lines",
    ).selectExpr(
        "carried.*", *(f"bigint({stat_exprs[name]}) AS {name}" for name in STATISTICS)
    )


def evaluate_quality(
    docs: DataFrame, quantile: float = 0.9995, min_group_size: int = 30
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept`` for each row.

    A text fails the base rules if it has fewer than 50 words or more than half are repeated. The
    remaining texts are used to fit a robust estimate of ``FEATURES`` per ``lang`` and ``source``,
    and are kept if their squared Mahalanobis distance is within the chi-square ``quantile``.
    Within a language, sources with fewer than ``min_group_size`` such texts are pooled.

    Null text fails the base rules, and failed texts have a null distance. A null language or source
    is treated as a regular group. Rows are not deduplicated. Other columns are ignored.
    """
    keys = ["lang", "source"]
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stddev_floors = {name: floor for name, (_, floor) in FEATURES.items()}
    estimator = RobustCovariance([*keys, "pooled"], stddev_floors)
    with Workspace(docs.sparkSession) as workspace:
        stats_df = compute_text_statistics(docs, "doc_id", *keys)
        stats_df = workspace.store(stats_df).selectExpr(
            "*", f"{failed_expr} AS base_failed"
        )
        passed_df = stats_df.filter("NOT base_failed")
        groups_df = passed_df.groupBy(*keys).agg(row_count())
        groups_df = workspace.store(
            groups_df.selectExpr("*", f"n_rows < {min_group_size} AS pooled")
        )
        features_df = workspace.store(
            skew_lookup_join(passed_df, groups_df, keys)
            .withColumn("source", F.expr("IF(pooled, NULL, source)"))
            .selectExpr(
                "*", *(f"{expr} AS {name}" for name, (expr, _) in FEATURES.items())
            )
        )
        distances_df = estimator.with_distance(features_df, estimator.fit(features_df))
        max_distance = math.sqrt(chi_square_quantile(quantile, len(FEATURES)))
        result_df = distances_df.unionByName(
            stats_df.filter("base_failed"), allowMissingColumns=True
        )
        quality_cols = (
            "base_failed",
            "distance",
            f"nvl(distance <= {max_distance}, false) AS kept",
        )
        return materialize(result_df.selectExpr("doc_id", *STATISTICS, *quality_cols))
