"""Weighted PageRank of an undirected graph.

In such a graph the only nodes without a way out are those without any link, and their score is
spread evenly, just like the random jump. So the scores are the solution of
`x - damping * inflow(x) = 1`, scaled to add up to 1. That system is symmetric once each node is
weighed by the inverse of its strength, so conjugate gradients solve it, in about a third of the
steps that power iteration takes. The variant of Chronopoulos and Gear needs one job per step.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit, try_divide

from showledger.operators.joins import HOT_KEY_ROW_THRESHOLD, skew_aware_left_join
from showledger.sources.scratch import (
    create_scratch_folder,
    checkpoint_to_scratch,
    staged,
)

_NODE_COLUMNS = ("partners", "strength", "lanes")
_VECTOR_COLUMNS = ("score", "residual", "direction", "direction_image")


def pagerank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    arcs_per_lane: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Each `node` with its number of `partners` and its `score`.

    `links` has each pair (`a`, `b`) once, with its weight `n`. A link from a node to itself only
    declares the node. Iteration ends when one more plain step would move the scores by less than
    `tolerance` in all. Each step is one join and one sum, in which a hub's arcs take several lanes.
    """
    both_ways = "stack(2, a, b, b, a) AS (node, partner)", "if(a = b, 0, n) AS n"
    with staged(links.selectExpr(*both_ways)) as arcs:
        nodes = arcs.groupBy("node").agg(
            expr("count_if(n > 0) AS partners"),
            expr("greatest(sum(n), 1) AS strength"),
            expr(f"count(*) div {arcs_per_lane:d} + 1 AS lanes"),
        )
        shares = skew_aware_left_join(
            arcs.filter("n > 0"), nodes, "node", "partners"
        ).selectExpr(
            "node",
            "pmod(xxhash64(partner), lanes) AS lane",
            "partner",
            "n / strength AS share",
        )
        with staged(shares) as shares:
            return _solve(nodes, shares, damping, tolerance)


def _solve(
    nodes: DataFrame, shares: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    state = nodes.withColumns(
        {name: lit(float(name == "residual")) for name in _VECTOR_COLUMNS}
    )
    spent, norm, step = None, float("inf"), 1.0
    while True:
        folder = create_scratch_folder(nodes.sparkSession, "scores")
        sums = Observation()
        observed = _with_residual_matvec(state, shares, damping).observe(
            sums,
            expr("coalesce(sum(score), 0) AS total"),
            expr("coalesce(sum(abs(residual)), 0) AS error"),
            expr("coalesce(sum(residual * residual / strength), 0) AS norm"),
            expr("coalesce(sum(residual * image / strength), 0) AS energy"),
        )
        state = checkpoint_to_scratch(observed, folder)
        found = sums.get
        if spent:
            spent.remove()
        if found["error"] <= tolerance * found["total"]:
            score = try_divide("score", lit(found["total"]))
            return state.select("node", "partners", score.alias("score"))

        kept = found["norm"] / norm
        spent, norm = folder, found["norm"]
        step = norm / (found["energy"] - kept * norm / step)
        direction = f"residual + {kept!r}D * direction"
        direction_image = f"image + {kept!r}D * direction_image"
        state = state.selectExpr(
            "node",
            *_NODE_COLUMNS,
            f"score + {step!r}D * ({direction}) AS score",
            f"residual - {step!r}D * ({direction_image}) AS residual",
            f"{direction} AS direction",
            f"{direction_image} AS direction_image",
        )


def _with_residual_matvec(
    state: DataFrame, shares: DataFrame, damping: float
) -> DataFrame:
    """Add the `image` of the residual: itself less its damped inflow."""
    senders = state.selectExpr(
        "node", "residual", "explode(sequence(0, lanes - 1)) AS lane"
    )
    sent = shares.join(senders, ["node", "lane"])
    inflows = sent.selectExpr("partner AS node", "residual * share AS inflow")
    own = [
        expr(f"max({name}) AS {name}") for name in (*_NODE_COLUMNS, *_VECTOR_COLUMNS)
    ]
    image = expr(f"max(residual) - {damping!r}D * coalesce(sum(inflow), 0) AS image")
    return (
        state.unionByName(inflows, allowMissingColumns=True)
        .groupBy("node")
        .agg(*own, image)
    )
