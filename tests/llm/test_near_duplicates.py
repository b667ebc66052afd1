"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.comparing import assert_rows
from tests.llm.corpus import WORD_PATTERN, documents, apply_word_edits, prose
from tillflow.llm import near_duplicates
from tillflow.llm.near_duplicates import MinHash, find_near_duplicate_groups


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and 5 * overlap >= 4 * (len(left) + len(right) - overlap) > 0
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 8)
    rng = random.Random(1)
    base_text = prose(rng, 100)
    long_text = prose(rng, 60_000)
    edit_chain = [prose(rng, 120)]
    for _ in range(12):
        edit_chain.append(apply_word_edits(rng, edit_chain[-1], 5))
    texts = [
        *(apply_word_edits(rng, base_text, rng.randint(2, 7)) for _ in range(150)),
        *[prose(rng, 30)] * 80,
        *edit_chain,
        *(long_text, apply_word_edits(rng, long_text, 500)),
        *("a b c d e f", "A  B\tC\nD E", "a b c d x y z", "É", "é", "one", "ONE"),
        *(None, None, "", " "),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (900, "p q"),
        (900, "p q"),
        (900, "r s"),
        (901, "r s"),
    ]
    rows.append((None, "p q"))
    expected = brute_force_groups(rows, 2)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 150
    assert_rows(
        find_near_duplicate_groups(documents(spark, *rows), MinHash(2)), *expected
    )


def test_shingle_sets_are_independent_of_batching():
    texts = [
        "",
        "a",
        None,
        "a b c d e f",
        "x" * 100 + " y",
        "a b",
        "\0 \0\0",
        "a b c d e " * 2,
    ]
    batched_sets = MinHash().shingle_sets(pa.array(texts))
    assert list(map(len, batched_sets)) == [
        len(get_shingles(text, 5)) for text in texts
    ]
    for text, expected in zip(texts, batched_sets, strict=True):
        assert np.array_equal(
            *MinHash().shingle_sets(pa.array([text], pa.string())), expected
        )


def test_signature_agreement_approximates_jaccard_similarity():
    rng, minhash = random.Random(2), MinHash(1)
    word_lists = [[f"{rng.random()}" for _ in range(100)] for _ in range(300)]
    left_signatures, right_signatures = (
        minhash.signatures(
            minhash.shingle_sets(
                pa.array([" ".join(words[span]) for words in word_lists])
            )
        )
        for span in (slice(90), slice(10, None))
    )
    matches = left_signatures == right_signatures
    assert abs(matches.mean() - 0.8) < 0.01
    assert matches.sum(axis=1).min() >= minhash.least_agreement
    assert (
        matches.reshape(-1, minhash.bands, minhash.band_size)
        .all(axis=2)
        .any(axis=1)
        .all()
    )
