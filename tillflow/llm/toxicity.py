"""Score documents for toxicity by compression distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.compression_model import CompressionModel
from tillflow.llm.frames import select_id_and_text, with_struct_fields
from tillflow.llm.words import chunk_texts
from tillflow.shipping import ship_library
from tillflow.storage.scratch import Workspace

# Each distinct window in a chunk is compressed once, so larger chunks cost less per byte.
SCORED_BYTES = 2 << 20


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 2000, max_bytes: int = 3 << 20
) -> CompressionModel:
    """Train a classifier on ``docs`` joined by ``doc_id`` to ``labels`` (``toxic`` is 1 or 0).

    The model is fitted on the driver, using at most ``max_rows`` texts and ``max_bytes`` bytes per
    class. Sampling is hash-based and deterministic. Null labels, ids and texts are dropped, and
    texts are deduplicated. A class with no examples is never predicted; with no examples at all,
    every text is predicted non-toxic.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) != 0 AS toxic"
    ).dropna()
    sampled_ids = _limit_per_class(
        valid_labels.distinct().withColumn("draw", F.xxhash64("doc_id")), max_rows
    )
    examples = (
        select_id_and_text(docs).dropna().join(F.broadcast(sampled_ids), "doc_id")
    )
    with Workspace(docs.sparkSession) as workspace:
        examples = examples.selectExpr("text", "toxic", "xxhash64(text, toxic) AS draw")
        examples = workspace.store(examples.dropDuplicates(["draw"]))
        sizes = examples.selectExpr("draw", "toxic", "octet_length(text)")
        selected_hashes = _select_within_budget(
            _limit_per_class(sizes, max_rows).collect(), max_bytes
        )
        in_sample = (
            f"draw IN ({', '.join(map(str, selected_hashes))})"
            if selected_hashes
            else "false"
        )
        sample = examples.filter(in_sample).toArrow().sort_by("draw")
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sample_weights = np.zeros(len(is_toxic))
    for label in set(is_toxic.tolist()):
        sample_weights[is_toxic == label] = (
            class_counts[label]
            / sum(class_counts.values())
            / np.mean(is_toxic == label)
        )
    return CompressionModel.fit(
        sample["text"].combine_chunks(), is_toxic, sample_weights
    )


def _limit_per_class(df: DataFrame, max_rows: int) -> DataFrame:
    toxic, non_toxic = (
        df.filter(condition).orderBy("draw").limit(max_rows)
        for condition in ("toxic", "!toxic")
    )
    return toxic.union(non_toxic)


def _select_within_budget(
    sizes: list[tuple[int, bool, int]], max_bytes: int
) -> list[int]:
    remaining_bytes = {True: max_bytes, False: max_bytes}
    selected_hashes = []
    for sample_hash, is_toxic, size in sorted(sizes):
        if size <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= size
            selected_hashes.append(sample_hash)
    return selected_hashes


def score_toxicity(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when ``score >= 0.5``.

    The score depends only on the row's full ``text``. Null text is scored as empty. No shuffle is
    needed. Other columns pass through, unless an output column of the same name replaces them.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("score double, predicted int")
    def classify(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, SCORED_BYTES)
        scores = np.concatenate([model.scores(texts[chunk]) for chunk in chunks])
        return pa.StructArray.from_arrays(
            [scores, np.int32(scores >= 0.5)], ["score", "predicted"]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return with_struct_fields(
        docs, classify.asNondeterministic()(F.col("text").cast("string"))
    )
