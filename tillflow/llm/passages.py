"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Extract *seeds*, the minimizers of each document's word k-mers.
2. Match each occurrence of a seed with its first occurrence in the corpus, so the number of matches
   is linear rather than quadratic in the number of copies.
3. Chain the collinear matches between a document and each source, with gap penalties.
4. Align each chain word by word with a source excerpt, and remove long, high-identity spans.
5. Rematch the remaining text, since a seed's first document may contain too little of a passage.
   Each window of the minimum passage length is matched with its own first occurrence, which finds
   every exact duplicate. Near a chain that failed alignment, even a single match is aligned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.chaining import Match, Passage, align_chain, chains
from tillflow.llm.frames import select_id_and_text, row_count
from tillflow.llm.ragged import flatten_bytes, find_run_offsets, rebatch_by_group
from tillflow.llm.words import (
    HashedWords,
    rebatch_by_text_size,
    chunk_texts,
    extract_words,
)
from tillflow.operators.joins import skew_lookup_join
from tillflow.shipping import ship_library
from tillflow.storage.scratch import Workspace, materialize

# Bytes of text per batch within which duplicate seeds are detected before the shuffle.
SEED_BATCH_BYTES = 4 << 20

_MATCHES_TYPE = pa.list_(pa.struct(dict.fromkeys(Match._fields, pa.int32())))
_TEXT_KEY_FIELDS = {"doc_id": pa.int64(), "version": pa.int32()}
_PAIR_KEY_FIELDS = {
    **_TEXT_KEY_FIELDS,
    "source_id": pa.int64(),
    "source_version": pa.int32(),
}
_SEED_FIELDS = {"seed": pa.int64(), "at": pa.int32(), "length": pa.int32()}
_SEED_SCHEMA = "seed long, doc_id long, version int, at int, length int"
_CHAIN_SCHEMA = pa.schema({**_PAIR_KEY_FIELDS, "matches": _MATCHES_TYPE})
_PASSAGE_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "source_id": pa.int64(),
    "source_start": pa.int32(),
    "source_end": pa.int32(),
    "identity": pa.float64(),
}
_UNRESOLVED_SEEDS_TYPE = pa.list_(pa.struct({**_SEED_FIELDS, "anchor": pa.int64()}))
_ALIGNED_SCHEMA = pa.schema(
    {
        **_TEXT_KEY_FIELDS,
        "passages": pa.list_(pa.struct(_PASSAGE_FIELDS)),
        "unsettled": _UNRESOLVED_SEEDS_TYPE,
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "removed_words": pa.int64(),
        "passages": pa.list_(pa.struct(_PASSAGE_FIELDS)),
        "text": pa.binary(),
    }
)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Seeding parameters and the minimum word count and alignment identity of a passage."""

    least_words: int = 50
    least_identity: float = 0.8
    seed_words: int = 5
    seed_window: int = 10

    @property
    def seed_shapes(self) -> list[tuple[int, int]]:
        """The (k-mer size, minimizer window) pairs for short and long seeds.

        Short seeds tolerate edits. Long seeds find a passage even if all its phrases also occur in
        earlier documents; every exact duplicate of ``least_words`` words contains one.
        """
        long_k = max(self.least_words // 2, self.seed_words + 1)
        return [
            (self.seed_words, self.seed_window),
            (long_k, max(self.least_words - long_k + 1, 1)),
        ]

    @property
    def least_chain(self) -> int:
        """Minimum span in words for a chain to be aligned, unless a nearby chain has failed."""
        return self.least_words // 3

    def accepts(self, passage: Passage) -> bool:
        is_long_enough = passage.end - passage.start >= self.least_words
        return is_long_enough and passage.identity >= self.least_identity


def remove_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove duplicate passages from each row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``removed_words``, ``passages`` and the deduplicated ``text``.
    Each passage records its word range (``start`` to ``end``), its source's id and word range, and
    the alignment ``identity``. Sources have a lower id, so the first copy is always kept. Words are
    compared with ASCII letters lowercased.

    A null text stays null. A row with a null id is left unchanged and is never a source. Rows that
    share an id are all returned and are not compared with each other, nor is a text compared with
    itself. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = select_id_and_text(docs).selectExpr(
        "doc_id", "hash(text) AS version", "text"
    )
    with Workspace(docs.sparkSession) as workspace:
        seeds = workspace.store(
            _find_shared_seeds(texts.where("doc_id IS NOT NULL"), config)
        )
        match_chains = _materialize_compacted(
            workspace, _chain_matches(_matches(seeds, seeds), config.least_chain)
        )
        candidates = _with_source_excerpts(match_chains, texts, config.least_words)
        aligned = _materialize_compacted(
            workspace,
            _align_chains(texts.join(candidates, list(_TEXT_KEY_FIELDS)), config),
        )

        unresolved = aligned.select(*_TEXT_KEY_FIELDS, F.inline("unsettled"))
        match_chains = workspace.store(
            _chain_matches(_rematch_unresolved(unresolved, seeds, texts, config), 0)
        )
        candidates = _with_source_excerpts(match_chains, texts, config.least_words)
        verified = aligned.where("size(passages) > 0").drop("unsettled").distinct()
        candidates = materialize(
            verified.join(candidates, list(_TEXT_KEY_FIELDS), "full")
        )

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _align_and_remove_passages(batch, config)
            for batch in rebatch_by_text_size(batches)
        )

    joined = texts.join(candidates, ["doc_id", "version"], "left")
    result = joined.mapInArrow(remove_passages, from_arrow_schema(_RESULT_SCHEMA))
    return result.withColumn("text", F.col("text").cast("string"))


def compute_minimizers(
    words: HashedWords, k: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of k-mers that are the minimum of a ``window`` in their text.

    In periodic text nearly all k-mers tie, so consecutive equal ones are reduced to one per window.
    """
    kmers = words.grams(k)
    remaining = words.remaining()
    minima = _sliding_window_reduce(np.minimum, kmers, window)
    minima[remaining < k + window - 1] = 0
    positions = np.flatnonzero(
        _sliding_window_reduce(np.maximum, minima[::-1], window)[::-1] == kmers
    )
    text_ends = positions + remaining[positions]
    window_ids = remaining[positions] // window
    positions = positions[
        find_run_offsets(kmers[positions], text_ends, window_ids)[:-1]
    ]
    return positions, kmers[positions]


def _sliding_window_reduce(
    combine: np.ufunc, values: np.ndarray, window: int
) -> np.ndarray:
    """Reduce each value with the next ``window - 1`` values, doubling the width at each step."""
    values, width = values.copy(), 1
    while width < window:
        step = min(width, window - width)
        values[:-step] = combine(values[:-step], values[step:])
        width += step
    return values


def _materialize_compacted(workspace: Workspace, df: DataFrame) -> DataFrame:
    """Repartition and store a result that is far smaller than its input, to avoid small files.

    Without Hadoop's native library, an executor starts several processes for every local file.
    """
    return workspace.store(df.repartition(*_TEXT_KEY_FIELDS))


def _find_shared_seeds(texts: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Return the occurrences of repeated seeds, filtering out the unique majority in one shuffle.

    A seed that repeats within a batch is already known to be shared. Only one of its occurrences is
    left unsalted; the others are salted through ``lane``, so frequent seeds do not cause skew.
    Rows are sorted first so that a retried task assigns the same salts.
    """

    def extract_salted_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, SEED_BATCH_BYTES):
            seed_batches = (
                seed_batch
                for chunk in rebatch_by_text_size([batch])
                for seed_batch in _extract_seeds(chunk, config)
            )
            seeds = pa.concat_batches(seed_batches)
            order = np.argsort(seeds["seed"].to_numpy())
            duplicates = np.flatnonzero(np.diff(seeds["seed"].to_numpy()[order]) == 0)
            salt = np.zeros(len(seeds), np.int32)
            is_repeated = np.zeros(len(seeds), bool)
            salt[order[duplicates + 1]] = 1 + order[duplicates + 1]
            is_repeated[order[duplicates]] = is_repeated[order[duplicates + 1]] = True
            yield seeds.append_column("lane", salt).append_column(
                "repeated", is_repeated
            )

    schema = f"{_SEED_SCHEMA}, lane int, repeated boolean"
    return (
        texts.sortWithinPartitions("doc_id", "version")
        .mapInArrow(extract_salted_seeds, schema)
        .selectExpr("*", "count(*) OVER (PARTITION BY seed, lane) AS meeting")
        .where("repeated OR meeting > 1")
        .drop("lane", "repeated", "meeting")
    )


def _extract_seeds(
    batch: pa.RecordBatch, config: PassageMatchConfig
) -> Iterator[pa.RecordBatch]:
    words = HashedWords.of(batch["text"])
    for k, window in config.seed_shapes:
        yield _build_seed_batch(batch, words, *compute_minimizers(words, k, window), k)


def _build_seed_batch(
    batch: pa.RecordBatch,
    words: HashedWords,
    positions: np.ndarray,
    hashes: np.ndarray,
    length,
) -> pa.RecordBatch:
    row_indices = np.searchsorted(words.bounds, positions, "right") - 1
    return pa.record_batch(
        {
            "seed": hashes.view(np.int64),
            "doc_id": batch["doc_id"].take(row_indices),
            "version": batch["version"].take(row_indices),
            "at": np.int32(positions - words.bounds[row_indices]),
            "length": np.full(len(row_indices), length, np.int32),
        }
    )


def _matches(query_seeds: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Join each query seed to its first entry in ``occurrences``, if that has a lower ``doc_id``."""
    first_expr = (
        "min(struct(doc_id AS source_id, version AS source_version, at AS source_at))"
    )
    first_occurrences = (
        occurrences.groupBy("seed")
        .agg(
            F.expr(f"{first_expr} AS first"), F.expr("max(doc_id) AS last"), row_count()
        )
        .where("first.source_id < last")
        .select("seed", "first.*", "n_rows")
    )
    return (
        skew_lookup_join(query_seeds, first_occurrences, ["seed"])
        .where("source_id < doc_id")
        .drop("seed")
    )


def _chain_matches(matches: DataFrame, min_span: int) -> DataFrame:
    """Chain each document-source pair's matches, keeping chains of at least ``min_span`` words.

    A document has at most one match per seed, so its length bounds the group size.
    """

    def chain_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, list(_PAIR_KEY_FIELDS)):
            pair_chains = [
                (first_row, chain)
                for first_row, runs in _merge_diagonal_matches(batch, offsets, min_span)
                for chain in chains(runs)
                if chain[-1].end - chain[0].at >= min_span
            ]
            pairs = batch.select(list(_PAIR_KEY_FIELDS)).take(
                pa.array([row for row, _ in pair_chains], pa.int64())
            )
            yield pairs.append_column(
                "matches", pa.array([chain for _, chain in pair_chains], _MATCHES_TYPE)
            )

    return (
        matches.repartition(*_PAIR_KEY_FIELDS)
        .sortWithinPartitions(
            *_PAIR_KEY_FIELDS, F.expr("at - source_at"), "at", "length"
        )
        .mapInArrow(chain_partition, from_arrow_schema(_CHAIN_SCHEMA))
    )


def _merge_diagonal_matches(batch: pa.RecordBatch, offsets: np.ndarray, min_span: int):
    """Merge overlapping or adjacent matches on the same diagonal.

    Yields the first row index and merged matches of each text pair spanning at least ``min_span``.
    """
    starts, source_starts, lengths = (batch[name].to_numpy() for name in Match._fields)
    spans = np.maximum.reduceat(starts + lengths, offsets[:-1]) - np.minimum.reduceat(
        starts, offsets[:-1]
    )
    rows = np.column_stack([starts, source_starts, lengths])
    for group in np.flatnonzero(spans >= min_span):
        runs: list[list[int]] = []
        for match in rows[offsets[group] : offsets[group + 1]].tolist():
            delta = match[0] - runs[-1][0] if runs else -1
            if runs and delta == match[1] - runs[-1][1] and delta <= runs[-1][2]:
                runs[-1][2] = max(runs[-1][2], delta + match[2])
            else:
                runs.append(match)
        yield offsets[group], [Match(*run) for run in runs]


def _with_source_excerpts(
    match_chains: DataFrame, texts: DataFrame, margin: int
) -> DataFrame:
    """Collect each document's ``chains``, each with a source excerpt padded by ``margin`` words."""
    keys = ["source_id", "source_version"]
    counts = match_chains.groupBy(*keys).agg(row_count())
    # Keep the column names of ``texts`` in this join so that a later join can reuse its shuffle.
    source_texts = texts.join(
        counts.toDF(*_TEXT_KEY_FIELDS, "n_rows"), list(_TEXT_KEY_FIELDS)
    ).toDF(*keys, "text", "n_rows")
    sources = source_texts.dropDuplicates(keys).select(
        *keys, "n_rows", extract_words("text").alias("words")
    )
    end = (
        f"element_at(matches, -1).source_at + element_at(matches, -1).length + {margin}"
    )
    return (
        skew_lookup_join(match_chains, sources, keys, counts=counts)
        .selectExpr("*", f"greatest(matches[0].source_at - {margin}, 0) AS skipped")
        .selectExpr(
            "*",
            f"concat_ws(' ', slice(words, skipped + 1, {end} - skipped)) AS excerpt",
        )
        .groupBy("doc_id", "version")
        .agg(
            F.expr(
                "collect_list(struct(source_id, skipped, matches, excerpt)) AS chains"
            )
        )
    )


def _align_chains(candidates: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Align each text's chains, returning ``passages`` and unresolved positions (``unsettled``)."""

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = HashedWords.of(batch["text"])
            passages = _verify_passages(batch["chains"], words, config)
            unresolved = _find_unresolved_positions(batch, words, passages, config)
            yield pa.record_batch(
                [batch["doc_id"], batch["version"], passages, unresolved],
                _ALIGNED_SCHEMA,
            )

    return candidates.mapInArrow(align_partition, from_arrow_schema(_ALIGNED_SCHEMA))


def _find_unresolved_positions(
    batch: pa.RecordBatch,
    words: HashedWords,
    passages: list[list[tuple]],
    config: PassageMatchConfig,
) -> pa.Array:
    """Return the positions outside each text's passages that may match another source.

    These are the short seeds near a match that produced no passage, and the windows of
    ``least_words`` words whose long seed has a match. A window's ``anchor`` is that long seed; a
    short seed is its own anchor.
    """
    positions = np.arange(len(words.hashes))
    min_words = config.least_words

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the distance from each word to the furthest end of any span that covers it."""
        max_ends = np.zeros_like(positions)
        np.maximum.at(max_ends, starts, ends)
        return np.maximum.accumulate(max_ends) - positions

    spans = [
        (row, *passage[:2])
        for row, doc_passages in enumerate(passages)
        for passage in doc_passages
    ]
    row_indices, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    passage_coverage = compute_coverage(
        words.bounds[row_indices] + starts, words.bounds[row_indices] + ends
    )

    matches = batch["chains"].flatten().field("matches")
    row_indices = np.repeat(
        np.arange(len(batch)), batch["chains"].value_lengths().to_numpy()
    )
    row_indices = np.repeat(row_indices, matches.value_lengths().to_numpy())
    match_starts, _, match_lengths = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    starts = words.bounds[row_indices] + match_starts
    match_coverage = compute_coverage(starts, starts + match_lengths)
    is_failed = passage_coverage[starts] < match_lengths
    retry_coverage = compute_coverage(
        np.maximum(starts - min_words, words.bounds[row_indices])[is_failed],
        np.minimum(starts + match_lengths + min_words, words.bounds[row_indices + 1])[
            is_failed
        ],
    )

    (short_k, short_window), (long_k, long_window) = config.seed_shapes
    seed_starts, hashes = compute_minimizers(words, short_k, short_window)
    needs_retry = (
        (retry_coverage > 0) & (passage_coverage < short_k) & (match_coverage < short_k)
    )[seed_starts]
    kmers = words.grams(long_k)
    minima = _sliding_window_reduce(np.minimum, kmers, long_window)
    window_starts = np.flatnonzero(
        (words.remaining() >= min_words) & (passage_coverage < min_words)
    )
    window_starts = window_starts[
        _is_in(minima[window_starts], kmers[match_coverage >= long_k])
    ]

    unresolved = np.concatenate([seed_starts[needs_retry], window_starts])
    anchors = np.concatenate([hashes[needs_retry], minima[window_starts]]).view(
        np.int64
    )
    hashes = np.concatenate(
        [hashes[needs_retry], words.grams(min_words)[window_starts]]
    )
    lengths = np.repeat([short_k, min_words], [needs_retry.sum(), len(window_starts)])
    order = np.argsort(unresolved)
    seed_batch = _build_seed_batch(batch, words, unresolved, hashes, lengths).select(
        list(_SEED_FIELDS)
    )
    seed_batch = seed_batch.append_column("anchor", pa.array(anchors)).take(order)
    offsets = np.int32(np.searchsorted(unresolved[order], words.bounds))
    return pa.ListArray.from_arrays(offsets, seed_batch.to_struct_array())


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set.view(np.uint64))).to_numpy(
        zero_copy_only=False
    )


def _rematch_unresolved(
    unresolved: DataFrame,
    seeds: DataFrame,
    texts: DataFrame,
    config: PassageMatchConfig,
) -> DataFrame:
    """Return matches covering each unresolved seed and window that occurs in an earlier document.

    Identical spans share an anchor, so only the anchors' occurrences are searched. Of the windows
    that start within one window length, only the first and last are kept, as they cover the rest.
    """
    min_words, ((short_k, _), (long_k, _)) = config.least_words, config.seed_shapes
    anchors = seeds.join(
        unresolved.selectExpr("anchor AS seed").distinct(), "seed", "left_semi"
    )
    windows = _extract_window_seeds(anchors.where(f"length = {long_k}"), texts, config)
    match = F.struct(*Match._fields)
    return (
        _matches(
            unresolved.drop("anchor"),
            anchors.where(f"length = {short_k}").unionByName(windows),
        )
        .groupBy(
            *_PAIR_KEY_FIELDS,
            "length",
            F.expr(f"if(length = {min_words}, at div {min_words}, at)"),
        )
        .agg(F.array_distinct(F.array(F.min(match), F.max(match))).alias("outermost"))
        .select(*_PAIR_KEY_FIELDS, F.inline("outermost"))
    )


def _extract_window_seeds(
    anchors: DataFrame, texts: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return a seed for each window of ``least_words`` words whose long seed is in ``anchors``."""
    min_words, (long_k, window) = config.least_words, config.seed_shapes[-1]

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = HashedWords.of(batch["text"])
            minima = _sliding_window_reduce(np.minimum, words.grams(long_k), window)
            has_anchor = _is_in(minima, batch["seeds"].flatten().to_numpy())
            positions = np.flatnonzero(has_anchor & (words.remaining() >= min_words))
            yield _build_seed_batch(
                batch, words, positions, words.grams(min_words)[positions], min_words
            )

    anchors_by_doc = anchors.groupBy(*_TEXT_KEY_FIELDS).agg(
        F.collect_set("seed").alias("seeds")
    )
    return texts.join(anchors_by_doc, list(_TEXT_KEY_FIELDS)).mapInArrow(
        extract_windows, _SEED_SCHEMA
    )


def _align_and_remove_passages(
    batch: pa.RecordBatch, config: PassageMatchConfig
) -> pa.RecordBatch:
    words, (buffer, offsets) = HashedWords.of(batch["text"]), flatten_bytes(
        batch["text"]
    )
    pass_results = zip(
        batch["passages"].to_pylist(), _verify_passages(batch["chains"], words, config)
    )
    passages = [
        sorted({*(tuple(passage.values()) for passage in old or []), *new})
        for old, new in pass_results
    ]
    texts = batch["text"].cast(pa.binary()).to_pylist()
    removed_counts = np.zeros(len(batch), np.int64)
    for row in (row for row, doc_passages in enumerate(passages) if doc_passages):
        content = buffer[offsets[row] : offsets[row + 1]]
        word_slice = words.of_text(row)
        word_offsets = np.append(words.starts[word_slice], len(content))
        keep_byte = np.ones(len(content), bool)
        drop_word = np.zeros(len(word_offsets), bool)
        for start, end, *_ in passages[row]:
            keep_byte[word_offsets[start] : word_offsets[end]], drop_word[start:end] = (
                False,
                True,
            )
        texts[row], removed_counts[row] = content[keep_byte].tobytes(), drop_word.sum()
    return pa.record_batch(
        [batch["doc_id"], words.counts, removed_counts, passages, texts], _RESULT_SCHEMA
    )


def _verify_passages(
    chains_by_doc: pa.Array, words: HashedWords, config: PassageMatchConfig
) -> list[list[tuple]]:
    chain_iter = _unpack_chains(chains_by_doc.flatten())
    passages = []
    for row, count in enumerate(chains_by_doc.value_lengths().fill_null(0).to_pylist()):
        doc_passages = set()
        doc_words = words.hashes[words.of_text(row)].tolist() if count else []
        for source_id, offset, chain, source_words in islice(chain_iter, count):
            for passage in _extract_chain_passages(
                chain, doc_words, source_words, config
            ):
                start, end, source_start, source_end, identity = passage
                doc_passages.add(
                    (
                        start,
                        end,
                        source_id,
                        source_start + offset,
                        source_end + offset,
                        identity,
                    )
                )
        passages.append(sorted(doc_passages))
    return passages


def _extract_chain_passages(
    chain: list[Match], words: list, source_words: list, config: PassageMatchConfig
) -> list[Passage]:
    """Return a chain's passages, including long exact matches inside low-identity alignments."""
    passages = list(
        filter(
            config.accepts, align_chain(chain, words, source_words, config.least_words)
        )
    )
    return passages + [
        Passage(match.at, match.end, match.source_at, match.source_end, 1.0)
        for match in chain
        if match.length >= config.least_words
        and not any(
            passage.start <= match.at and match.end <= passage.end
            for passage in passages
        )
        and words[match.at : match.end]
        == source_words[match.source_at : match.source_end]
    ]


def _unpack_chains(
    chain_structs: pa.StructArray,
) -> Iterator[tuple[int, int, list[Match], list[int]]]:
    """Yield (source id, excerpt offset, excerpt-relative matches, excerpt word hashes) per chain."""
    for chunk in (
        chain_structs[chunk_slice]
        for chunk_slice in chunk_texts(chain_structs.field("excerpt"))
    ):
        excerpts = HashedWords.of(chunk.field("excerpt"))
        offsets = chunk.field("skipped").to_numpy()
        counts = chunk.field("matches").value_lengths().to_numpy()
        matches = np.column_stack(chunk.field("matches").flatten().flatten())
        matches[:, 1] -= np.repeat(offsets, counts)
        match_iter = map(Match._make, matches.tolist())
        metadata = zip(
            chunk.field("source_id").to_pylist(), offsets.tolist(), counts.tolist()
        )
        for idx, (source_id, offset, count) in enumerate(metadata):
            source_words = excerpts.hashes[excerpts.of_text(idx)].tolist()
            yield source_id, offset, list(islice(match_iter, count)), source_words
