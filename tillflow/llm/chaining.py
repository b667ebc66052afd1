"""Collinear chaining of exact matches between two texts, and alignment of the resulting chains."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Chaining penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.0625

# Alignment penalty per edited word, and the score drop that ends an alignment (X-drop).
EDIT_COST = 1.5
MAX_SCORE_DROP = 20


class Match(NamedTuple):
    """An exact ``length``-word match from ``at`` in the text and ``source_at`` in the source."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        return self.at + self.length

    @property
    def source_end(self) -> int:
        return self.source_at + self.length


class Passage(NamedTuple):
    """Two aligned word ranges and the fraction of alignment columns that match."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class PrefixMaxTree:
    """A Fenwick tree with O(log n) increase-only updates and prefix maximum queries."""

    def __init__(self, size: int, min_value):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def max_of_first(self, count: int):
        best = self._least
        while count:
            best = max(best, self._nodes[count])
            count &= count - 1
        return best


def compute_chain_scores(
    matches: Sequence[Match],
) -> tuple[list[float], list[int | None]]:
    """Return the score of the best chain ending at each match, and the match's predecessor in it.

    A predecessor must end before the match starts in both texts. The gap cost is linear, so it
    splits into one term per match (Abouelhoda and Ohlebusch, 2005). A sweep over the text then
    only needs a prefix maximum query over source positions.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores = [0.0] * len(matches)
    predecessors = [None] * len(matches)
    for index, match in sorted(enumerate(matches), key=lambda entry: entry[1]):
        while matches[pending[-1]].end <= match.at:
            ended_index = pending.pop()
            end = matches[ended_index].end
            source_end = matches[ended_index].source_end
            adjusted_score = scores[ended_index] + GAP_COST * (end + source_end)
            tree.raise_to(
                bisect_right(source_ends, source_end) - 1, (adjusted_score, ended_index)
            )
        adjusted_score, best_index = tree.max_of_first(
            bisect_right(source_ends, match.source_at)
        )
        gain = adjusted_score - GAP_COST * (match.at + match.source_at)
        scores[index] = match.length + max(gain, 0)
        predecessors[index] = best_index if gain > 0 else None
    return scores, predecessors


def chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Split all matches into disjoint chains, yielding the highest-scoring first."""
    scores, predecessors = compute_chain_scores(matches)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: (-scores[index], matches[index])):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Match], words: list, source: list, margin: int
) -> Iterator[Passage]:
    """Align a chain's gaps and ``margin`` words past each end, and return high-scoring segments.

    The chain's matches come from hashes, so they are verified against the actual words.
    """
    pos, source_pos = chain[0].at, chain[0].source_at
    left_context = (
        words[max(pos - margin, 0) : pos],
        source[max(source_pos - margin, 0) : source_pos],
    )
    left_extension = _extend_alignment(left_context[0][::-1], left_context[1][::-1])[
        ::-1
    ]
    runs = [
        Match(pos - run.end, source_pos - run.source_end, run.length)
        for run in left_extension
    ]
    for match in [
        *chain,
        Match(chain[-1].end + margin, chain[-1].source_end + margin, 0),
    ]:
        gap = words[pos : match.at], source[source_pos : match.source_at]
        gap_runs = _extend_alignment(*gap, is_anchored=match.length > 0)
        runs += [
            Match(pos + run.at, source_pos + run.source_at, run.length)
            for run in gap_runs
        ]
        pos, source_pos = match.end, match.source_end
        if words[match.at : pos] == source[match.source_at : source_pos]:
            runs.append(match)
    return _find_high_scoring_segments([run for run in runs if run.length])


def _extend_alignment(
    words: list, source: list, is_anchored: bool = False
) -> list[Match]:
    """Align both lists from the start and return the matches.

    Most passages do not continue past the common prefix. Unless a match follows (``is_anchored``),
    the remaining suffixes are therefore aligned only if they share a bigram.
    """
    prefix_length = 0
    for word, source_word in zip(words, source):
        if word != source_word:
            break
        prefix_length += 1
    suffix = words[prefix_length:][::-1]
    source_suffix = source[prefix_length:][::-1]
    should_extend = is_anchored or not set(pairwise(suffix)).isdisjoint(
        pairwise(source_suffix)
    )
    reversed_pairs = (
        longest_common_subsequence(suffix, source_suffix) if should_extend else []
    )
    word_matches = (
        Match(len(words) - 1 - i, len(source) - 1 - j, 1)
        for i, j in reversed(reversed_pairs)
    )
    return [Match(0, 0, prefix_length), *word_matches]


def longest_common_subsequence(
    first: Sequence, second: Sequence
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, preferring rightmost matches.

    Each row of the dynamic programming table is a bit vector whose zero bits mark where the LCS
    length increases (Hyyrö, 2004).
    """
    position_masks: dict = {}
    for j, item in enumerate(second):
        position_masks[item] = position_masks.get(item, 0) | 1 << j
    rows, row = [], (1 << len(second)) - 1
    for item in first:
        matched = row & position_masks.get(item, 0)
        row = (row + matched) | (row - matched)
        rows.append(row)
    pairs = []
    i = len(first) - 1
    j = len(second) - 1
    end_diagonal = len(second) - len(first)
    while i >= 0 and j >= 0:
        if first[i] == second[j]:
            pairs.append((i, j))
            i, j = i - 1, j - 1
        elif rows[i] >> j & 1 and (
            j - i >= end_diagonal or not _same_lcs_length_above(rows, i, j)
        ):
            j -= 1
        else:
            i -= 1
    return pairs[::-1]


def _same_lcs_length_above(rows: list[int], i: int, j: int) -> bool:
    column_mask = (2 << j) - 1
    return (
        i > 0
        and (rows[i - 1] & column_mask).bit_count()
        == (rows[i] & column_mask).bit_count()
    )


def _find_high_scoring_segments(runs: list[Match]) -> Iterator[Passage]:
    """Yield segments found by X-drop extension, each trimmed back to its peak score."""
    first = 0
    while first < len(runs):
        matched = score = peak = runs[first].length
        last, edits, identity = first, 0, 1.0
        for index in range(first + 1, len(runs)):
            previous_run, run = runs[index - 1], runs[index]
            gap_length = max(
                run.at - previous_run.end, run.source_at - previous_run.source_end
            )
            score -= EDIT_COST * gap_length
            if score <= 0 or score < peak - MAX_SCORE_DROP:
                break
            score = score + run.length
            matched = matched + run.length
            edits = edits + gap_length
            if score > peak:
                peak = score
                last = index
                identity = matched / (matched + edits)
        first_run, last_run = runs[first], runs[last]
        yield Passage(
            first_run.at,
            last_run.end,
            first_run.source_at,
            last_run.source_end,
            identity,
        )
        first = last + 1
