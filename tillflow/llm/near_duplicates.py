"""Near-duplicate detection with MinHash LSH, verifying every edge on the full shingle sets.

1. Group documents with identical shingle sets and use the minimum id as each group's representative.
2. Assign representatives to the same LSH bucket when their signatures agree in a band.
3. Compare each with the leader (minimum id) of its buckets, linking most duplicates in linear time.
4. In buckets that still span several components, compare the members outside the largest component
   with all others, so no candidate is missed. To avoid materializing pairs, each document records
   the *blocks* of similar documents that contain a signature match and is verified against those.

Comparisons filter on signature agreement before computing exact Jaccard similarity. Connected
components are computed with alternating large-star and small-star steps.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import select_id_and_text, row_count
from tillflow.llm.ragged import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
    rebatch_by_group,
)
from tillflow.llm.words import HashedWords, mix64, chunk_texts
from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import skew_lookup_join
from tillflow.operators.ranking import first_per_key
from tillflow.shipping import ship_library
from tillflow.storage.scratch import Workspace, materialize

# Approximate limits for each side (build and probe) of a tile, the unit a task compares at a time.
TILE_DOCUMENTS = 400
TILE_BYTES = 4 << 20

# Maximum number of skewed keys, largest first, whose split counts are broadcast for salting.
MAX_SKEWED_KEYS = 500_000

# Rank of build rows that any probe row can match. Other build rows use their component id as rank.
MIN_RANK = -(1 << 63)

# Maps a probe row's data to a boolean mask of the build rows it matches.
Test = Callable[[np.ndarray], np.ndarray]

# Creates a comparator from the build rows' data and their group key (the ``room`` column).
ComparatorFactory = Callable[[list[np.ndarray], int], Test]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters, signature computation and similarity comparators.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent``. With the default bands, the LSH false negative rate is 3 per million pairs at
    exactly 80% similarity and 7 per billion at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_size: int = 5

    @property
    def length(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum number of equal signature values: five standard deviations below the threshold."""
        threshold = self.percent / 100
        return self.length * threshold - 5 * math.sqrt(
            self.length * threshold * (1 - threshold)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        sets = []
        for chunk in chunk_texts(texts):
            words = HashedWords.of(texts[chunk])
            ngrams = words.grams(self.shingle_words)
            sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
            for start, size in zip(words.bounds.tolist(), sizes.tolist()):
                sorted_hashes = np.sort(ngrams[start : start + size])
                sets.append(sorted_hashes[find_run_offsets(sorted_hashes)[:-1]])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature: 16 bits of its minimum under each multiply-add-shift hash."""
        multipliers, addends = mix64(
            np.arange(1, 2 * self.length + 1, dtype="u8")
        ).reshape(2, -1)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        shingles = np.concatenate(sets)
        starts = offsets[non_empty]
        minima = np.zeros((self.length, len(sets)), np.uint64)
        hashes = np.empty_like(shingles)
        for row, multiplier, addend in zip(minima, multipliers | 1, addends):
            np.multiply(shingles, multiplier, out=hashes)
            hashes += addend
            row[non_empty] = np.minimum.reduceat(hashes, starts)
        return (minima.T >> 16).astype("<u2", order="C")

    def sign(self, text: str, with_set: bool = False) -> Column:
        """Return a struct column of ``n_shingles``, ``signature`` and ``content`` for ``text``.

        ``content`` holds the shingle set if ``with_set`` is true, and its digest otherwise.
        """
        fields = {
            "n_shingles": pa.int64(),
            "signature": pa.binary(),
            "content": pa.binary(),
        }
        encode_set = bytes if with_set else xxhash.xxh3_128_digest

        @F.arrow_udf("n_shingles long, signature binary, content binary")
        def minhash_udf(texts: pa.Array) -> pa.Array:
            rows = []
            for chunk in chunk_texts(texts):
                sets = self.shingle_sets(texts[chunk])
                for shingles, signature in zip(sets, self.signatures(sets)):
                    rows.append(
                        (
                            len(shingles),
                            signature.tobytes(),
                            encode_set(shingles.tobytes()),
                        )
                    )
            return pa.array(rows, pa.struct(fields))

        return minhash_udf(text).alias("signed")

    def buckets(self, signature: str) -> Column:
        """Return the LSH bucket keys: a hash of each band, with the band index in the low bits."""
        width = 2 * self.band_size
        bits = self.bands.bit_length()
        parts = (
            f"substring({signature}, {n * width + 1}, {width})"
            for n in range(self.bands)
        )
        bands = (
            f"shiftleft(xxhash64({part}), {bits}) + {band}"
            for band, part in enumerate(parts)
        )
        return F.expr(f"array({', '.join(bands)})")

    def compare_signatures(self, build_rows: list[np.ndarray]) -> Test:
        matrix = np.stack(build_rows).view("<u2")
        min_agreement = self.least_agreement
        return (
            lambda probe: (matrix == probe.view("<u2")).sum(1, np.int16)
            >= min_agreement
        )

    def compare_in_bucket(self, build_rows: list[np.ndarray], bucket: int) -> Test:
        """Return a signature comparator that matches a pair only in the first bucket it shares."""
        band = bucket % (1 << self.bands.bit_length())
        match_signatures = self.compare_signatures(build_rows)
        prefix_len = band * self.band_size
        earlier_bands = np.stack(build_rows).view("<u2")[:, :prefix_len].T.copy()

        def match_new_pairs(probe: np.ndarray) -> np.ndarray:
            is_equal = earlier_bands == probe.view("<u2")[:prefix_len, None]
            collided_earlier = (
                is_equal.reshape(band, self.band_size, len(build_rows)).all(1).any(0)
            )
            return match_signatures(probe) & ~collided_earlier

        return match_new_pairs

    def compare_sets(self, build_rows: list[np.ndarray], _group_key: int = 0) -> Test:
        sizes = np.array([len(row) // 8 for row in build_rows])
        shingles = np.concatenate(build_rows).view(np.uint64)
        order = np.argsort(shingles, kind="stable")
        shingles, row_indices = (
            shingles[order],
            np.repeat(np.arange(len(build_rows)), sizes)[order],
        )

        def match_sets(probe: np.ndarray) -> np.ndarray:
            probe_set = probe.view(np.uint64)
            starts = np.searchsorted(shingles, probe_set)
            ends = np.searchsorted(shingles, probe_set, "right")
            overlap = np.bincount(
                row_indices[concat_ranges(starts, ends - starts)],
                minlength=len(build_rows),
            )
            return 100 * overlap >= self.percent * (sizes + len(probe_set) - overlap)

        return match_sets

    def compare_both(self, build_rows: list[np.ndarray], _group_key: int = 0) -> Test:
        """Return a comparator for data that holds a signature followed by a shingle set."""
        set_offset = 2 * self.length
        match_signatures = self.compare_signatures(
            [row[:set_offset] for row in build_rows]
        )
        match_sets = self.compare_sets([row[set_offset:] for row in build_rows])

        def match_both(probe: np.ndarray) -> np.ndarray:
            is_candidate = match_signatures(probe[:set_offset])
            return (
                is_candidate & match_sets(probe[set_offset:])
                if is_candidate.any()
                else is_candidate
            )

        return match_both


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with ASCII
    letters lowercased; a shorter text is a single shingle. ``component_id`` is the minimum id in
    the connected component, and ``kept`` is true only for that document.

    A null text or one without words has an empty set and matches nothing. A row with a null id also
    matches nothing; it is kept and has a null component. Rows that share an id form one vertex, and
    all of them are returned. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ship_library(docs.sparkSession)
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        signatures = texts.select("doc_id", minhash.sign("text"))
        signatures = workspace.store(signatures.select("doc_id", "signed.*"))
        valid_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        agg_exprs = F.expr("min(doc_id) AS doc_id"), F.expr(
            "any_value(signature) AS signature"
        )
        representatives = workspace.store(
            valid_docs.groupBy("content").agg(*agg_exprs, row_count())
        )
        exact_groups = representatives.filter("n_rows > 1").selectExpr(
            "content", "doc_id AS b", "n_rows"
        )
        exact_edges = skew_lookup_join(
            valid_docs.selectExpr("content", "doc_id AS a"), exact_groups, ["content"]
        )
        near_edges = _find_near_duplicate_edges(
            workspace, texts, representatives, minhash
        )
        components = connected_components(
            exact_edges.select("a", "b").union(near_edges)
        )
        groups = signatures.join(
            components, F.expr("doc_id = node"), "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )
        return materialize(groups)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. Rows with a null id are all kept."""
    kept_counts = (
        find_near_duplicate_groups(docs, minhash)
        .filter("kept")
        .groupBy("doc_id")
        .count()
    )
    unique_ids, duplicate_ids = (
        kept_counts.filter(cond).select("doc_id") for cond in ("count = 1", "count > 1")
    )
    # Use a shuffle hash join to avoid sorting the texts.
    deduped = docs.join(unique_ids.hint("shuffle_hash"), "doc_id", "semi")
    deduped = deduped.unionByName(docs.filter("doc_id IS NULL"))
    if not duplicate_ids.isEmpty():
        duplicate_rows = docs.join(duplicate_ids, "doc_id", "semi")
        deduped = deduped.unionByName(
            first_per_key(duplicate_rows, ["doc_id"], ["text"])
        )
    return deduped.select(*(f"`{name}`" for name in docs.columns))


def _find_near_duplicate_edges(
    workspace: Workspace, texts: DataFrame, signatures: DataFrame, minhash: MinHash
):
    """Return edges that give the same components as all near-duplicate pairs in ``signatures``."""
    banded = signatures.select(
        "doc_id", F.explode(minhash.buckets("signature")).alias("room")
    )
    buckets = banded.groupBy("room").agg(F.expr("min(doc_id) AS leader"), row_count())
    members = workspace.store(
        skew_lookup_join(
            banded, workspace.store(buckets.filter("n_rows > 1")), ["room"]
        )
    )
    leaders = members.groupBy("doc_id").agg(F.expr("collect_set(leader) AS leaders"))
    candidates = texts.join(leaders, "doc_id").dropDuplicates(["doc_id", "text"])
    candidates = candidates.select(
        "doc_id", "leaders", minhash.sign("text", with_set=True)
    )
    candidates = workspace.store(candidates.select("doc_id", "leaders", "signed.*"))

    components = connected_components(_find_edges_to_leaders(candidates, minhash))
    labels = _with_blocks(candidates).join(components, F.expr("doc_id = node"), "left")
    labels = workspace.store(
        labels.withColumn("component", F.coalesce("component", "doc_id"))
    )
    candidate_blocks = workspace.store(
        _find_candidate_blocks(workspace, members, labels, minhash).distinct()
    )
    block_edges = _find_edges_to_blocks(
        workspace, candidate_blocks, labels, candidates, minhash
    )
    return labels.select("doc_id", "component").union(block_edges)


def _find_edges_to_leaders(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    comparison_rows = candidates.selectExpr("*", "explode(leaders) AS room").selectExpr(
        "room",
        "doc_id",
        "doc_id AS component",
        "doc_id AS target",
        f"IF(room = doc_id, {MIN_RANK}, NULL) AS rank",
        "8 * n_shingles AS bytes",
        "signature || content AS data",
    )
    return _compare_within_tiles(
        _with_tiles(comparison_rows), minhash.compare_both
    ).selectExpr("doc_id AS a", "target AS b")


def _with_blocks(candidates: DataFrame) -> DataFrame:
    """Add ``block``, the id of a tile-sized group of documents with the same minimum leader."""
    by_leader = candidates.selectExpr(
        "doc_id", "n_shingles", "signature", "array_min(leaders) AS room"
    )
    num_splits = F.expr(f"ceil(sum({_load('8 * n_shingles')})) AS parts")
    return _with_split_counts(by_leader, [num_splits], "parts").selectExpr(
        "* EXCEPT (room, parts)", "xxhash64(room, pmod(hash(doc_id), parts)) AS block"
    )


def _find_candidate_blocks(
    workspace: Workspace, members: DataFrame, labels: DataFrame, minhash: MinHash
):
    """Pair each document with the blocks of its same-bucket signature matches in other components."""
    labeled_members = members.join(labels.select("doc_id", "component"), "doc_id").drop(
        "leader"
    )
    multi_component_buckets = workspace.store(
        labeled_members.groupBy("room", "component")
        .count()
        .groupBy("room")
        .agg(
            F.expr("max(struct(count, component)) AS most"),
            F.expr("sum(count) AS n_rows"),
        )
        .filter("most.count < n_rows")
        .selectExpr("room", "most.component AS largest", "n_rows")
    )
    ranks = f"IF(component = largest, array({MIN_RANK}), array(component, NULL))"
    comparison_rows = skew_lookup_join(
        labeled_members, multi_component_buckets, ["room"]
    ).selectExpr(
        "room",
        "doc_id",
        "component",
        f"explode({ranks}) AS rank",
        f"{2 * minhash.length} AS bytes",
    )
    signatures = labels.selectExpr("doc_id", "block AS target", "signature AS data")
    tiled = _with_tiles(workspace.store(comparison_rows)).join(signatures, "doc_id")
    return _compare_within_tiles(tiled, minhash.compare_in_bucket)


def _find_edges_to_blocks(
    workspace: Workspace, candidate_blocks, labels, candidates, minhash: MinHash
) -> DataFrame:
    sizes = labels.selectExpr("doc_id", "8 * n_shingles AS bytes")
    probe_rows = candidate_blocks.selectExpr("target AS room", "doc_id", "component")
    build_rows = labels.selectExpr(
        "block AS room",
        "doc_id",
        "component AS target",
        f"{MIN_RANK} AS rank",
        "8 * n_shingles AS bytes",
    ).join(probe_rows.select("room").distinct(), "room")
    comparison_rows = workspace.store(
        build_rows.unionByName(
            probe_rows.join(sizes, "doc_id"), allowMissingColumns=True
        )
    )
    tiled = _with_tiles(comparison_rows).join(
        candidates.selectExpr("doc_id", "content AS data"), "doc_id"
    )
    return _compare_within_tiles(tiled, minhash.compare_sets).select(
        "component", "target"
    )


def _load(size_expr: str) -> str:
    """Return SQL for the fraction of a tile side used by a document of ``size_expr`` bytes."""
    return f"greatest(1D / {TILE_DOCUMENTS}, least(1D, {size_expr} / {TILE_BYTES}))"


def _with_split_counts(
    rows: DataFrame, counts: list[Column], total_expr: str
) -> DataFrame:
    """Add the split ``counts`` for each row's ``room`` key, defaulting to 1 for non-skewed keys."""
    split_counts = rows.groupBy("room").agg(*counts)
    skewed_keys = (
        split_counts.filter(f"{total_expr} > 1")
        .orderBy(F.expr(total_expr).desc())
        .limit(MAX_SKEWED_KEYS)
    )
    return rows.join(F.broadcast(skewed_keys), "room", "left").fillna(
        1, split_counts.columns[1:]
    )


def _with_tiles(comparison_rows: DataFrame) -> DataFrame:
    """Split each ``room``'s build and probe sides, replicating rows to one ``tile`` per split pair."""
    build_splits, probe_splits = (
        F.expr(f"ceil(sum(IF(rank IS {null_check}, {_load('bytes')}, 0))) AS {name}")
        for null_check, name in (("NOT NULL", "across"), ("NULL", "down"))
    )
    column = "pmod(xxhash64(doc_id), across)"
    row = "pmod(xxhash64(doc_id), down) * across"
    tiles = f"""IF(rank IS NULL, sequence({row}, {row} + across - 1),
                                 sequence({column}, across * down - 1, across))"""
    with_splits = _with_split_counts(
        comparison_rows, [build_splits, probe_splits], "across * down"
    )
    return with_splits.selectExpr(
        "* EXCEPT (bytes, across, down)", f"explode({tiles}) AS tile"
    )


def _compare_within_tiles(
    tiled: DataFrame, make_comparator: ComparatorFactory
) -> DataFrame:
    """Compare each probe row's ``data`` with the build rows in the same ``room`` and ``tile``.

    Build rows have a non-null ``rank``. A probe row can match only those whose rank is below its
    ``component``, and is returned once for each distinct ``target`` among its matches.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["room", "tile"]):
            matches = np.array(
                list(_matches(batch, offsets, make_comparator)), np.int64
            ).reshape(-1, 3)
            yield pa.record_batch(list(matches.T), ["doc_id", "component", "target"])

    return (
        tiled.withColumn("hosts", F.expr("rank IS NOT NULL"))
        .repartition("room", "tile")
        .sortWithinPartitions("room", "tile", "hosts")
        .mapInArrow(compare_partition, "doc_id long, component long, target long")
    )


def _matches(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, make_comparator: ComparatorFactory
) -> Iterator[tuple]:
    buffer, offsets = flatten_bytes(batch["data"])
    data = [buffer[start:end] for start, end in pairwise(offsets.tolist())]
    is_build = batch["hosts"].to_numpy(zero_copy_only=False)
    columns = "room", "doc_id", "component", "rank", "target"
    group_key, doc_id, component, rank, target = (
        batch[name].fill_null(0).to_numpy() for name in columns
    )
    for start, end in pairwise(tile_offsets.tolist()):
        build_slice = slice(end - np.count_nonzero(is_build[start:end]), end)
        if not start < build_slice.start < end:
            continue
        comparator = make_comparator(data[build_slice], int(group_key[start]))
        for probe_idx in range(start, build_slice.start):
            is_match = comparator(data[probe_idx]) & (
                rank[build_slice] < component[probe_idx]
            )
            for target_id in set(target[build_slice][is_match].tolist()):
                yield doc_id[probe_idx], component[probe_idx], target_id
