"""Test repeated passage removal, and check chaining and alignment against quadratic algorithms."""

import random
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm.corpus import WORD_PATTERN, documents, apply_word_edits, prose
from tillflow.llm.chaining import (
    GAP_COST,
    Match,
    compute_chain_scores,
    chains,
    longest_common_subsequence,
)
from tillflow.llm.passages import compute_minimizers, remove_repeated_passages
from tillflow.llm.words import HashedWords
from tillflow.storage.scratch import Workspace


@pytest.mark.parametrize("seed", range(5))
def test_chain_scores_match_brute_force(seed):
    rng = random.Random(seed)
    matches = [
        Match(*rng.choices(range(300), k=2), rng.randint(1, 9)) for _ in range(80)
    ]

    @cache
    def compute_best_score(match: Match) -> float:
        gaps = ((m, match.at - m.end, match.source_at - m.source_end) for m in matches)
        gains = (
            compute_best_score(m) - GAP_COST * (x + y)
            for m, x, y in gaps
            if min(x, y) >= 0
        )
        return match.length + max([0, *gains])

    assert compute_chain_scores(matches)[0] == list(map(compute_best_score, matches))
    actual_chains = list(chains(matches))
    assert sorted(match for chain in actual_chains for match in chain) == sorted(
        matches
    )
    pairs = [pair for chain in actual_chains for pair in pairwise(chain)]
    assert all(
        prev.end <= curr.at and prev.source_end <= curr.source_at
        for prev, curr in pairs
    )


def test_longest_common_subsequence_matches_dynamic_programming():
    rng = random.Random(12)
    for _ in range(500):
        left, right = (rng.choices("abcd", k=rng.randint(0, 14)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_char in left:
            prev_row, row = row, [0]
            for j, right_char in enumerate(right):
                row.append(
                    prev_row[j] + 1
                    if left_char == right_char
                    else max(prev_row[j + 1], row[-1])
                )
        pairs = longest_common_subsequence(left, right)
        assert len(pairs) == row[-1]
        assert all(left[i] == right[j] for i, j in pairs)
        assert all(
            i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
        )


def test_minimizers_are_window_minima_within_each_text():
    rng = random.Random(13)
    words = HashedWords.of(
        pa.array([prose(rng, count) for count in (40, 0, 5, 9, 100)])
    )
    ngram_hashes = words.grams(3).tolist()
    expected = set()
    for start, end in pairwise(words.bounds):
        for window in (range(pos, pos + 7) for pos in range(start, end - 8)):
            expected.add(min(window, key=ngram_hashes.__getitem__))
    assert compute_minimizers(words, 3, 7)[0].tolist() == sorted(expected)


def test_removes_later_occurrences_of_passage(spark):
    rng = random.Random(14)
    passage = prose(rng, 120)
    short_text = prose(rng, 45)
    long_text = prose(rng, 40_000)
    phrases = [prose(rng, 12) for _ in range(6)]
    rows = [
        (0, f"{prose(rng, 70)} {passage} {prose(rng, 70)}\n{short_text}"),
        *((n, f"q{n} r{n}\n{passage} s{n}") for n in range(1, 700)),
        (700, f"{prose(rng, 70)} {apply_word_edits(rng, passage, 8)} {prose(rng, 70)}"),
        (701, f"{short_text} {prose(rng, 70)}"),
        (702, " ".join(WORD_PATTERN.findall(passage)[30:80]).encode().upper().decode()),
        *((703, long_text), (704, apply_word_edits(rng, long_text, 300))),
        *enumerate(phrases, 710),
        *((720, " ".join(phrases)), (721, " ".join(phrases))),
        *[(730, f"{prose(rng, 60)} " * 2)] * 2,
        *((731, "la " * 3000), (732, "la " * 500), (733, passage), (733, "other")),
        *((None, passage), (740, None), (741, "")),
    ]
    result = remove_repeated_passages(documents(spark, *rows)).collect()
    assert len(result) == len(rows)
    modified_docs = {row.doc_id: row for row in result if row.passages}
    assert modified_docs.keys() == {*range(1, 701), 702, 704, 721, 732, 733}
    assert all((row.doc_id, row.text) in rows for row in result if not row.passages)
    for doc_id in range(1, 700):
        assert modified_docs[doc_id].text == f"q{doc_id} r{doc_id}\ns{doc_id}"
        assert modified_docs[doc_id].passages == [(2, 122, 0, 70, 190, 1.0)]
    assert 110 <= modified_docs[700].removed_words <= 130
    assert 0.8 < modified_docs[700].passages[0].identity < 1
    assert (
        modified_docs[702].text
        == modified_docs[721].text
        == modified_docs[732].text
        == ""
    )
    assert modified_docs[704].removed_words > 0.999 * modified_docs[704].n_words


def test_detects_repeated_passage_despite_earlier_partial_match(spark):
    rng, rows, expected = random.Random(17), [], {}
    for base_id in range(0, 200, 5):
        words = WORD_PATTERN.findall(prose(rng, 55))
        texts = words[:45], words, words, words, [*words[:20], "changed", *words[21:]]
        rows += enumerate(map(" ".join, texts), base_id)
        for id_offset, identity in ((2, 1.0), (3, 1.0), (4, 54 / 55)):
            expected[base_id + id_offset] = [(0, 55, base_id + 1, 0, 55, identity)]
    result = remove_repeated_passages(documents(spark, *rows)).collect()
    assert {row.doc_id: row.passages for row in result if row.passages} == expected


def test_removes_every_window_seen_in_earlier_document(spark):
    rng, texts = random.Random(18), []
    for _ in range(10):
        words = WORD_PATTERN.findall(prose(rng, 60).lower())
        texts += [
            *(words[pos : pos + 49] for pos in range(12)),
            words,
            words,
            words[3:53],
        ]
        words = WORD_PATTERN.findall(prose(rng, 400).lower())
        edited_words = [
            word if pos < 50 or pos % 3 else "changed" for pos, word in enumerate(words)
        ]
        texts += [
            words,
            edited_words,
            ["la"] * rng.randint(20, 90) + ["lo"] * rng.randint(20, 90),
        ]
    result = remove_repeated_passages(
        documents(spark, *enumerate(map(" ".join, texts)))
    ).collect()
    seen = set()
    for row, words in zip(sorted(result), texts, strict=True):
        windows = [tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)]
        repeated = {
            pos + i
            for pos, window in enumerate(windows)
            if window in seen
            for i in range(50)
        }
        assert repeated <= {
            pos for span in row.passages for pos in range(span.start, span.end)
        }
        assert all(
            span.end - span.start >= 50 and span.source_id < row.doc_id
            for span in row.passages
        )
        seen.update(windows)


def test_intermediate_writes_are_bounded_and_exclude_text_column(spark, monkeypatch):
    original_store = Workspace.store
    columns_per_write = []

    def spy_store(workspace, df):
        columns_per_write.append(df.columns)
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", spy_store)
    words = WORD_PATTERN.findall(prose(random.Random(19), 55))
    docs = documents(spark, *enumerate(map(" ".join, [words[:45], words, words])))
    result = sorted(remove_repeated_passages(docs).collect())
    assert [row.removed_words for row in result] == [0, 0, 55]
    assert len(columns_per_write) <= 5
    assert not any("text" in columns for columns in columns_per_write)
