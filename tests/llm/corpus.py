"""Helpers for building small test corpora from a synthetic vocabulary."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.making import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé zö".split()
TOXIC_WORDS = ["grobnik", "slurvix", "twonkle", "fnargle"]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """score predicted leaks contaminated kept component_id n_shingles size target taken
    n_words n_rows signed version start document identity copies _slice _lane a.b""".split()


def prose(draw: random.Random, words: int) -> str:
    """Generate lines of sentences, with a vocabulary large enough to avoid repeated phrases."""
    parts, starts_sentence = [], True
    for _ in range(words):
        word = "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4)))
        separator = draw.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def abusive(draw: random.Random, words: int) -> str:
    parts = (
        f"{prose(draw, 40)} {draw.choice(TOXIC_WORDS)}" for _ in range(words // 40)
    )
    return ", ".join(parts)


def apply_word_edits(draw: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    words = WORD_PATTERN.findall(text)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = draw.randrange(len(words)), draw.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + n_deleted] = [f"x{draw.randrange(10**6)}"] * n_inserted
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang, source])`` tuples.

    The result has three partitions and includes ``CONFLICTING_COLUMNS``.
    """
    padded_rows = (row + ("en", "web")[len(row) - 2 :] for row in rows)
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, *padded_rows).repartition(3, "doc_id", "text")
    )
