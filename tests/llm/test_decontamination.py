"""Test that the q-gram filter finds exactly the same windows as a full alignment."""

import random

import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpus import documents, prose
from tests.making import make_df
from tillflow.llm import qgram_filter
from tillflow.llm.decontamination import flag_contaminated
from tillflow.llm.qgram_filter import QGramMatchConfig, QGramIndex


def min_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(rng: random.Random, text: str, count: int) -> str:
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", text[pos] + "q"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("letters", ["ab", "abcdefé字"])
def test_qgram_filter_matches_full_alignment(monkeypatch, letters):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 50)
    rng, config = random.Random(3), QGramMatchConfig()
    items = [
        "".join(rng.choices(letters, k=length)) for length in (10, 24, 57, 80, 103)
    ]
    texts = [
        "".join(rng.choices(letters, k=rng.choice([0, 37])))
        + add_typos(rng, item, n_typos)
        for item in items
        for n_typos in range(0, len(item) // 7 + 1)
    ]
    expected = {}
    for item_idx, item_text in enumerate(items[1:], 1):
        size = min(len(item_text), config.window)
        for start in range(len(item_text) - size + 1):
            for text_idx, text in enumerate(texts):
                if (
                    distance := min_edit_distance(item_text[start : start + size], text)
                ) <= config.edits(size):
                    expected[text_idx, item_idx, start] = distance
    matches = sorted(
        QGramIndex(items).search(texts).tolist(), key=lambda match: -match[6]
    )
    assert {(match[0], match[1], match[4]): match[6] for match in matches} == expected
    assert 15 < len({text_idx for text_idx, *_ in expected}) < len(texts) - 5


def test_finds_excerpt_with_max_edits_at_every_offset():
    # The item and its misspelled excerpts are synthetic test data.
    item = "".join(random.Random(5).choices("abcdefghij", k=120))
    texts = [
        "".join(
            "q" if pos % 10 == 0 < pos else char
            for pos, char in enumerate(item[start:][:80])
        )
        for start in range(41)
    ]
    matches = {
        (match[0], match[4], match[6])
        for match in QGramIndex([item]).search(texts).tolist()
    }
    assert matches == {(start, start, 7) for start in range(41)}


@pytest.mark.parametrize("block_chars", [1_000_000, 300])
def test_flags_only_contaminated_documents(spark, block_chars):
    rng = random.Random(4)
    first = prose(rng, 40)
    second = prose(rng, 60)
    prefix = prose(rng, 100_000) + " "
    items = (
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, ""),
        (5, "ba de"),
        (None, "?!"),
    )
    rows = [
        (0, prefix + first),
        (1, first.upper().replace(" ", " | ")),
        (2, add_typos(rng, second, 15)),
        (3, f"{prose(rng, 20)} {second[100:220]} {prose(rng, 20)}"),
        *[(4, f"{second}\n{first}")] * 2,
        (None, first),
        *((10, first[:50]), (11, first[50:110]), (12, "ba de"), (13, ""), (14, None)),
    ]
    docs = documents(spark, *rows)
    benchmark_df = make_df(spark, "item_id int, text string", *items)
    flagged_df = flag_contaminated(docs, benchmark_df, block_chars=block_chars)
    assert sorted(flagged_df.columns) == sorted(docs.columns)
    result = flagged_df.collect()
    leaks = {row.doc_id: row.leaks for row in result if row.contaminated}
    assert len(result) == len(rows)
    item_ids_by_doc = {
        doc_id: {leak.item_id for leak in doc_leaks}
        for doc_id, doc_leaks in leaks.items()
    }
    assert item_ids_by_doc == {0: {1}, 1: {1}, 2: {2}, 3: {2}, 4: {1, 2}, None: {1}}
    assert leaks[0] == [(1, len(prefix), len(prefix + first.rstrip(".,")), 1.0, 0)]
    assert leaks[3][0].item_share < 0.5


def test_plan_evaluates_udf_once_without_shuffle(spark):
    docs = make_df(spark, "text string", ("some text",))
    flagged_df = flag_contaminated(
        docs, make_df(spark, "item_id int, text string", (1, "an item"))
    )
    plan = get_physical_plan(flagged_df.filter("NOT contaminated"))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
