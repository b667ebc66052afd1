"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration's state is written to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import skew_lookup_join
from tillflow.storage.scratch import IterationWorkspace, Workspace, materialize

MAX_STEPS = 200
TILE_NODES = 128


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges ``a``-``b``.

    A component is identified by its minimum node. That node and isolated nodes are omitted from
    the result. Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014). The
    iteration count is logarithmic in the longest path, and a node's neighbours are only
    aggregated, never collected into a list.
    """
    workspace = IterationWorkspace(input_edges.sparkSession)
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for _ in range(MAX_STEPS):
        edges = workspace.store(edges.distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))
    raise RuntimeError(f"the components did not settle in {MAX_STEPS} steps")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.expr("high AS centre")).agg(F.expr("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_find_min_neighbours(edges), F.expr("low = centre"), "left")
    return joined.selectExpr("high", "nvl(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = edges.join(_find_min_neighbours(edges), F.expr("high = centre"))
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def build_cooccurrence_edges(memberships: DataFrame) -> DataFrame:
    """Materialize ``node``-``neighbour`` edges whose ``weight`` is the number of shared groups.

    ``memberships`` has one row per ``grp`` and ``node``. Large groups are hashed into buckets, and
    each pair of buckets forms a tile that any task can process. Node pairs are partially
    aggregated in the task that generates them.
    """
    with Workspace(memberships.sparkSession) as workspace:
        sizes = (
            memberships.groupBy("grp")
            .agg(F.expr("count(*) AS n_rows"))
            .filter("n_rows > 1")
        )
        sizes = workspace.store(
            sizes.selectExpr("*", f"ceil(n_rows / {TILE_NODES}) AS parts")
        )
        buckets = workspace.store(
            skew_lookup_join(memberships, sizes, ["grp"])
            .groupBy("grp", "parts", F.expr("pmod(hash(node), parts) AS part"))
            .agg(F.expr("collect_list(node) AS nodes"))
        ).selectExpr(
            "grp", "part", "explode(sequence(0L, parts - 1)) AS other_part", "nodes"
        )
        tile_keys = ["grp", "part", "other_part"]
        return materialize(
            buckets.join(buckets.toDF("grp", "other_part", "part", "others"), tile_keys)
            .selectExpr("explode(nodes) AS node", "others")
            .selectExpr("node", "explode(others) AS neighbour")
            .filter("node != neighbour")
            .groupBy("node", "neighbour")
            .agg(F.expr("count(*) AS weight"))
        )


def weighted_pagerank(
    nodes: DataFrame, edges: DataFrame, damping=0.85, tolerance=1e-9
) -> DataFrame:
    """Return each ``node`` with its number of ``neighbours`` and its weighted PageRank ``score``.

    The weight matrix W of ``edges`` is symmetric, so with degree matrix D the scores are
    proportional to D y, where (D - damping W) y = 1. Each score's relative error is within
    ``tolerance`` once no residual of that system exceeds it.
    """
    degree_aggs = F.expr("count(*) AS neighbours"), F.expr(
        "double(sum(weight)) AS degree"
    )
    degrees = materialize(edges.groupBy("node").agg(*degree_aggs))
    weights = nodes.join(
        _solve_conjugate_gradient(degrees, edges, damping, tolerance), "node", "left"
    ).selectExpr(
        "node",
        "nvl(neighbours, 0) AS neighbours",
        "nvl(degree * solution, 1) AS weight",
    )
    score = F.col("weight") / weights.select(F.sum("weight")).scalar()
    return weights.select("node", "neighbours", score.alias("score"))


def _solve_conjugate_gradient(
    degrees: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve (D - damping W) y = 1 by conjugate gradient, returning each node's ``solution``.

    This needs far fewer passes than power iteration. The Chronopoulos and Gear (1989) variant
    takes only one pass over the edges and one aggregation per iteration.
    """
    workspace = IterationWorkspace(degrees.sparkSession)
    # The initial guess makes the scores proportional to the degrees.
    mean = degrees.selectExpr("nvl(avg(degree), 1)").first()[0]
    initial_guess = (
        f"{1 / ((1 - damping) * mean)!r}D AS solution",
        f"1 - degree / {mean!r}D AS residual",
    )
    state = degrees.selectExpr("*", *initial_guess, "0D AS direction", "0D AS effect")
    prev_norm_sq = alpha = None
    for _ in range(MAX_STEPS):
        neighbour_values = state.selectExpr(
            "node AS neighbour", "residual / degree AS value"
        )
        contributions = edges.join(neighbour_values, "neighbour")
        weighted_sums = contributions.groupBy("node").agg(
            F.expr("sum(weight * value) AS received")
        )
        matvec = f"residual - {damping}D * received AS image"
        state = workspace.store(
            state.join(weighted_sums, "node").selectExpr(*state.columns, matvec)
        )
        max_residual, norm_sq, curvature = state.selectExpr(
            "nvl(max(abs(residual)), 0)",
            "sum(residual * residual / degree)",
            "sum(image * residual / degree)",
        ).first()
        if max_residual <= tolerance:
            return state
        beta = norm_sq / prev_norm_sq if alpha else 0.0
        alpha = norm_sq / (curvature - (beta * norm_sq / alpha if alpha else 0.0))
        prev_norm_sq = norm_sq
        direction = f"(residual / degree + {beta!r}D * direction)"
        direction_matvec = f"(image + {beta!r}D * effect)"
        state = state.selectExpr(
            "node",
            "neighbours",
            "degree",
            f"solution + {alpha!r}D * {direction} AS solution",
            f"residual - {alpha!r}D * {direction_matvec} AS residual",
            f"{direction} AS direction",
            f"{direction_matvec} AS effect",
        )
    raise RuntimeError(f"the ranks did not converge in {MAX_STEPS} steps")
