"""Additive effects of two crossed groupings, by least squares that shrinks them towards 0.

A value is modelled as ``m + a[left] + b[right]``. The unknowns minimise the squared errors plus
``penalty`` times all squared effects. With many levels on both sides no machine holds the system
of equations, so it is solved by conjugate gradients: every step is a join of the pairs that occur
with the current direction, followed by a sum per level. Rows with the same pair count as one
link, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.reuse import materialize


def crossed_effects(rows: DataFrame, left: Column, right: Column, value: Column, penalty: float,
                    tolerance: float = 1e-5, most_steps: int = 1000) -> tuple[float, DataFrame]:
    """The constant m, and a row per level: side ("left" or "right"), level (as text), effect.

    Every effect is within ``tolerance`` of its exact value: the system's least eigenvalue is
    ``penalty`` at least, so the length of the remaining errors bounds the distance. A NULL level is
    a level of its own; rows without a value don't count.
    """
    name = lambda side, level: F.struct(F.lit(side).alias("side"), F.coalesce(
        F.concat(F.lit("="), level.cast("string")), F.lit("")).alias("level"))
    pairs = materialize(rows.select(name("left", left).alias("a"), name("right", right).alias("b"), value.alias("y"))
                        .where("y is not null").groupBy("a", "b").agg(F.count("*").alias("n"), F.sum("y").alias("y")))
    total, mean = pairs.agg(F.sum("n"), F.sum("y") / F.sum("n")).first()
    if not total:
        return 0.0, rows.sparkSession.createDataFrame([], "side string, level string, effect double")
    links = materialize(pairs.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other"), "n", "y"),
                                                      F.struct(F.col("b").alias("node"), F.col("a").alias("other"), "n", "y")))))
    nodes = links.groupBy("node").agg(F.sum("n").alias("n"), (F.sum("y") - mean * F.sum("n")).alias("r"))
    scale = F.col("n") + penalty
    state = nodes.withColumns({"x": F.lit(0.0), "p": F.col("r") / scale})
    left_over, rz, along = state.agg(F.sum(F.col("r") ** 2), F.sum(F.col("r") ** 2 / scale), F.sum(F.col("n") * F.col("p"))).first()
    for _ in range(most_steps):
        if left_over <= (penalty * tolerance) ** 2:
            break
        spread = links.join(state.select(F.col("node").alias("other"), "p"), "other").groupBy("node").agg(
            F.sum(F.col("n") * F.col("p")).alias("spread"))
        state = materialize(state.join(spread, "node").withColumn(
            "q", scale * F.col("p") + F.col("spread") - F.col("n") * (along / total)).drop("spread"))
        r, q = F.col("r"), F.col("q")
        step = rz / state.agg(F.sum(F.col("p") * q)).first()[0]
        r = r - step * q
        # Summed over the new errors themselves: what old sums would leave is rounding, once the errors are small.
        left_over, after, n_r = state.agg(F.sum(r ** 2), F.sum(r ** 2 / scale), F.sum(F.col("n") * r / scale)).first()
        rz, turn = after, after / rz
        along = n_r + turn * along
        state = state.select("node", "n", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"),
                             (r / scale + turn * F.col("p")).alias("p"))
    else:
        raise ArithmeticError(f"effects did not settle within {most_steps} steps")
    state = materialize(state.select("node", "n", "x"))
    shift = state.agg(F.sum(F.col("n") * F.col("x"))).first()[0] / total
    level = F.when(F.col("node.level") != "", F.expr("substring(node.level, 2)"))
    return mean - shift, state.select("node.side", level.alias("level"), F.col("x").alias("effect"))
