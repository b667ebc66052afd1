"""Test that a mix meets its targets overall and per window, and uses each word once per epoch."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import documents
from tillflow.llm.mixing import cyclic_weights, weights_by_source, plan_mix


def compute_water_filling_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if level * weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: level * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    sources = rng.choices(["Z", "a", "b", "é", None], [60, 20, 1, 15, 8], k=600)
    texts = ["word " * rng.randint(1, 80) for _ in sources]
    edge_cases = [(1000, None, "blank"), (1001, "", "a"), (None, "x y", "a")]
    edge_cases += [(1002, "x " * 9000, "Z")] * 2 + [(1003, "x", "c")]
    return [
        (doc_id, text, "en", source)
        for doc_id, text, source in [*zip(range(600), texts, sources), *edge_cases]
    ]


def test_mix_respects_targets_epoch_caps_and_block_size(spark, rows):
    mix = plan_mix(documents(spark, *rows), cyclic_weights([1, 2, 3]), block_words=16)
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    targets = compute_water_filling_targets(
        sizes, {"Z": 1, "a": 2, "b": 3, "blank": 1, "c": 2, "é": 3, None: 1}
    )
    summary = mix.summary().collect()
    assert len(summary) == len(rows)
    for row in summary:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row["size"]
        sampled_words[row.source] += row.taken
    assert targets["b"] == 3 * sizes["b"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )

    slots, word_offsets = defaultdict(list), Counter()
    for piece in mix.pieces.orderBy("slot", "position").collect():
        assert piece.position == sum(previous.n_words for previous in slots[piece.slot])
        assert piece.first_word == word_offsets[piece.row_no, piece.epoch]
        word_offsets[piece.row_no, piece.epoch] += piece.n_words
        slots[piece.slot].append(piece)
    assert sum(
        sum(piece.n_words for piece in block) != 16 for block in slots.values()
    ) <= len(sizes)
    for start in range(0, len(slots) - 250, 97):
        window_counts = Counter(
            slots[n][0].source for n in range(start, start + 200) if slots[n]
        )
        assert all(
            abs(window_counts[s] - 200 * targets[s] / sizes.total()) < 4
            for s in targets
        )


def test_sampled_documents_are_independent_of_partitioning(spark, rows):
    weights = weights_by_source({"a": 1, None: 1})
    docs = documents(spark, *rows)
    mixed_df, coalesced_mixed_df = (
        plan_mix(df, weights, share=0.2).documents(docs)
        for df in (docs, docs.coalesce(1))
    )
    assert mixed_df.columns == docs.columns
    copies = Counter(mixed_df.select("doc_id", "source").collect())
    assert copies == Counter(coalesced_mixed_df.select("doc_id", "source").collect())
    assert {source for _, source in copies} == {"a", None}
    assert 1 < max(copies.values()) <= 3
