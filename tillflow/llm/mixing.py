"""Mix sources to target weights using a low-discrepancy schedule, in pure Spark SQL.

The mix is a sequence of *slots*. Slot i is assigned to the source whose interval of the cumulative
targets contains the point i / golden ratio (mod 1). These points are evenly distributed, so the
target proportions hold locally as well as globally. Each source's documents are reshuffled every
epoch and split into *blocks* with a fixed word count. The source's n-th slot gets its n-th block,
until its target word count is met exactly.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.frames import row_count
from tillflow.llm.words import extract_words
from tillflow.operators.joins import composite_key, skew_lookup_join
from tillflow.operators.sequences import slice_by_range, with_sum_before
from tillflow.storage.scratch import Workspace, materialize

INVERSE_GOLDEN_RATIO = "0.618033988749894848BD"

# All gaps between n golden-ratio points are below 2 / n, so two slots per block are enough for
# even the smallest source, although nearly all blocks are placed in the first half of the slots.
SLOTS_PER_BLOCK = 2

_TARGET_WORDS = "bigint(round(target))"

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up weights by source name."""
    weight = F.lit(default)
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), value).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.selectExpr("*", "source IS NULL AS unnamed")
        ranked = _with_global_prefix_sum(
            with_null_flag, ["unnamed", "source"], F.lit(1), "place"
        )
        weight = F.get(
            F.lit(list(map(float, weights))), F.expr(f"int(place % {len(weights)})")
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``members`` has one row per input row: ``row_no``, ``doc_id``, ``source``, ``size``,
    ``source_size`` and ``target``. ``pieces``, sorted by ``slot`` and ``position``, gives the
    training order. Each piece is a span of ``n_words`` words starting at ``first_word`` in document
    ``row_no``, for a given ``epoch``.
    """

    members: DataFrame
    pieces: DataFrame

    def summary(self) -> DataFrame:
        """Return ``members`` with the sampled word count (``taken``) and rounded ``copies``."""
        sampled_words = self.pieces.groupBy("row_no").agg(
            F.expr("sum(n_words) AS taken")
        )
        return self.members.join(sampled_words, "row_no", "left").selectExpr(
            "* EXCEPT (row_no, taken)",
            "nvl(taken, 0) AS taken",
            "nvl(bigint(round(taken / size)), 0) AS copies",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as many times as the mix samples it.

        Only a source's last document can be partially sampled; it counts if at least half is used.
        Rows with the same ID, source and text split their copies evenly.
        """
        copies = (
            self.summary()
            .groupBy(composite_key(["doc_id", "source", "text_hash"]).alias("identity"))
            .agg(F.expr("int(round(avg(copies))) AS copies"))
            .filter("copies > 0")
        )
        join_key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
        keyed = docs.select(F.struct("*").alias("document"), join_key.alias("identity"))
        repeated = keyed.join(copies, "identity").selectExpr(
            "*", "explode(sequence(1, copies))"
        )
        return repeated.select("document.*")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, allocated to sources by weight.

    Each target is capped at ``max_epochs`` times its source's size; the excess is redistributed to
    other sources by weight. The plan depends only on ``doc_id``, ``source``, ``text`` and ``seed``.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled, nor
    are sources without a positive weight. Duplicate rows count as separate documents. Other columns
    are ignored, and empty input yields an empty plan.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        doc_sizes = workspace.store(
            docs.select(
                F.monotonically_increasing_id().alias("row_no"),
                "doc_id",
                "source",
                F.xxhash64("text").alias("text_hash"),
                F.size(extract_words("text")).cast("long").alias("size"),
            )
        )
        sources = doc_sizes.groupBy("source").agg(
            F.expr("sum(size) AS source_size"), row_count()
        )
        sources = workspace.store(weight_fn(workspace.store(sources)))
        sources = workspace.store(_with_targets(sources, share, max_epochs))
        members = materialize(skew_lookup_join(doc_sizes, sources, ["source"]))

        quota_expr = f"({_TARGET_WORDS} + {block_words - 1}) div {block_words} AS quota"
        slots = _schedule_blocks(
            sources.selectExpr("source", quota_expr).filter("quota > 0")
        )
        blocks = _split_into_blocks(members, block_words, seed)
        return MixPlan(members, materialize(blocks.join(slots, "block").drop("block")))


def _with_global_prefix_sum(
    df: DataFrame, order_by: list[str], value: Column, output_col: str
) -> DataFrame:
    sliced = materialize(slice_by_range(df, [], order_by))
    return with_sum_before(sliced, [], order_by, value, output_col).drop("_slice")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate targets by water-filling: each source gets ``min(level * weight, cap)``.

    Each candidate level assumes that the sources that saturate first are capped and the others
    split the remaining budget. The final level is the maximum of these candidates.
    """
    capped = sources.selectExpr("*", f"{max_epochs} * source_size AS cap")
    weighted = capped.filter("weight > 0").selectExpr("*", "cap / weight AS full")
    sliced = materialize(slice_by_range(weighted, [], ["full", "source"]))
    for column in ("cap", "weight"):
        sliced = with_sum_before(
            sliced, [], ["full", "source"], F.col(column), f"{column}_before"
        )
    total_size, total_weight = sources.selectExpr(
        "sum(source_size)", "sum(greatest(weight, 0))"
    ).first()
    remaining_budget = F.lit(total_size) * share - F.col("cap_before")
    levels = F.try_divide(
        remaining_budget, F.lit(total_weight) - F.col("weight_before")
    )
    level = sliced.select(F.max(levels)).first()[0]
    target = F.when(
        F.col("weight") > 0, F.least("cap", F.col("weight") * level)
    ).otherwise(0)
    return capped.select(
        "source", "source_size", target.cast("double").alias("target"), "n_rows"
    )


def _schedule_blocks(quotas: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``block`` key: a source and the slot's rank within that source.

    The cumulative block quotas are bucketed into equal-width cells, which turns the range join
    between points and intervals into a balanced equi-join.
    """
    n_blocks, n_sources = quotas.selectExpr("nvl(sum(quota), 0)", "count(*)").first()
    n_slots = SLOTS_PER_BLOCK * n_blocks
    n_slices = 1 << _slice_bits(quotas)
    cell_width = n_blocks // (n_sources + 16 * n_slices) + 1
    intervals = _with_global_prefix_sum(
        quotas, ["source"], F.col("quota"), "low"
    ).selectExpr(
        "*",
        f"explode(sequence(low div {cell_width}, (low + quota - 1) div {cell_width})) AS cell",
    )
    fraction = f"double(CAST(id + 1 AS decimal(18, 0)) * {INVERSE_GOLDEN_RATIO} % 1)"
    points = (
        quotas.sparkSession.range(n_slots)
        .selectExpr(
            "id AS slot",
            f"least(floor({fraction} * {n_blocks}), {n_blocks - 1}) AS point",
        )
        .selectExpr("*", f"point div {cell_width} AS cell")
    )
    assigned = (
        points.join(intervals, "cell")
        .filter("point BETWEEN low AND low + quota - 1")
        .selectExpr("slot", "source", f"slot div {n_slots // n_slices + 1} AS _slice")
    )
    ranked = with_sum_before(assigned, ["source"], ["slot"], F.lit(1), "number")
    return ranked.select("slot", composite_key(["source", "number"]).alias("block"))


def _slice_bits(df: DataFrame) -> int:
    """Return enough bits to split a source into at least one slice per shuffle partition."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()


def _split_into_blocks(members: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle each source and return the document spans that make up each ``block``.

    Documents are shuffled by sorting on a hash, whose leading bits slice any source evenly.
    """
    shuffled = (
        members.selectExpr("*", f"{_TARGET_WORDS} AS wanted")
        .filter("size > 0 AND wanted > 0")
        .selectExpr(
            "*", "explode(sequence(0, int((wanted - 1) div source_size))) AS epoch"
        )
        .selectExpr("*", f"xxhash64({seed}L, epoch, text_hash, doc_id) AS draw")
        .selectExpr("*", f"shiftright(draw, {64 - _slice_bits(members)}) AS _slice")
    )
    order_by = ["draw", "doc_id", "row_no"]
    with_offsets = with_sum_before(
        shuffled, ["source", "epoch"], order_by, F.col("size"), "before"
    )
    block_numbers = f"sequence(start div {block_words}, (stop - 1) div {block_words})"
    return (
        with_offsets.selectExpr("*", "epoch * source_size + before AS start")
        .filter("start < wanted")
        .selectExpr("*", "least(start + size, wanted) AS stop")
        .selectExpr("*", f"explode({block_numbers}) AS number")
        .selectExpr("*", f"greatest(start, number * {block_words}) AS first")
        .selectExpr(
            "struct(source, number) AS block",
            f"first - number * {block_words} AS position",
            "row_no",
            "doc_id",
            "source",
            "epoch",
            "first - start AS first_word",
            f"least(stop, (number + 1) * {block_words}) - first AS n_words",
        )
    )
