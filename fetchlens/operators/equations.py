"""Distributed preconditioned conjugate gradient solver for symmetric positive definite systems.

All vectors are stored in a DataFrame with one row per unknown. The Chronopoulos and Gear (1989)
variant is used, so each iteration needs one matrix-vector product and one inner product reduction.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fetchlens.functions.numbers import total
from fetchlens.sources.scratch import IterativeMaterializer

# Exact arithmetic needs at most one iteration per unknown; rounding can need several times more.
_MAX_ITERATIONS_PER_UNKNOWN = 20


def solve_conjugate_gradient(
    equations: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-11,
) -> DataFrame:
    """Solve ``matrix @ value = target`` and return one ``(node, value)`` row per unknown.

    Args:
        equations: One ``(node, target, diagonal)`` row per unknown. ``diagonal`` is the
            preconditioner and must be positive. The closer it is to the matrix diagonal, the
            faster the solver converges.
        matvec: Maps ``(node, input)`` rows to ``(node, product)`` rows that, summed per node,
            give the matrix-vector product.
        tolerance: Convergence threshold for the residual, relative to the right-hand side.

    Raises:
        ArithmeticError: A value is null or non-finite, or the solver does not converge.
    """
    residual = col("residual")
    direction = col("direction")
    direction_product = col("image")
    preconditioned = residual / col("diagonal")
    product = col("product")
    zero_columns = (lit(0.0).alias(name) for name in ("value", "direction", "image"))
    state = equations.select(
        "node", "diagonal", col("target").alias("residual"), *zero_columns
    )
    materializer = IterativeMaterializer(equations.sparkSession)
    iterations = 0
    initial_error = None
    previous_error = math.inf
    previous_alpha = 1.0
    while True:
        product_terms = matvec(state.select("node", preconditioned.alias("input")))
        combined = state.unionByName(product_terms, allowMissingColumns=True)
        sums = (F.sum(name).alias(name) for name in combined.columns[1:])
        state = materializer.advance(combined.groupBy("node").agg(*sums))
        inner_products = total(preconditioned * residual), total(
            preconditioned * product
        )
        counts = count(preconditioned * product), count("*")
        error, curvature, num_non_null, num_unknowns = state.agg(
            *inner_products, *counts
        ).first()
        if num_non_null < num_unknowns or not math.isfinite(error + curvature):
            raise ArithmeticError(
                "the equations hold a number that is null or not finite"
            )
        initial_error = initial_error or error
        if error <= tolerance**2 * initial_error:
            return state.select("node", "value")
        if (iterations := iterations + 1) > _MAX_ITERATIONS_PER_UNKNOWN * num_unknowns:
            raise ArithmeticError(
                f"no solution within {tolerance} after {iterations} steps"
            )

        beta = error / previous_error
        alpha = error / (curvature - beta * error / previous_alpha)
        state = state.withColumns(
            {
                "direction": preconditioned + beta * direction,
                "image": product + beta * direction_product,
            }
        ).withColumns(
            {
                "value": col("value") + alpha * direction,
                "residual": residual - alpha * direction_product,
            }
        )
        state = state.drop("product")
        previous_error = error
        previous_alpha = alpha
