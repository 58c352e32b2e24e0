"""Distributed minimisation of a convex function with one parameter per row, such as a team rating.

Spark ML's linear models keep their coefficients in a single vector on one machine. Here the
parameters stay in a DataFrame, and each iteration collects only a few aggregates. The method is
diagonally preconditioned gradient descent with Barzilai-Borwein (1988) step sizes.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.sources.workspace import materialize_with_metrics

_MAX_ITERATIONS = 500


def minimise(
    params: DataFrame,
    gradient_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_move: float = math.inf,
) -> DataFrame:
    """Return ``params`` with a ``value`` column holding the minimiser, to within ``tolerance``.

    ``gradient_fn`` takes the rows with their current values and adds three columns: ``gradient``,
    ``curvature``, and an ``error`` whose maximum bounds the distance of any value from the optimum.
    ``max_move`` clips each update to prevent overshooting where the function is flat.
    """
    gradient = F.col("gradient")
    curvature = F.col("curvature")
    gradient_delta = gradient - F.col("last_gradient")
    iterate = params.withColumns(
        dict.fromkeys(["value", "move", "last_gradient"], F.lit(0.0))
    )
    for _ in range(_MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            gradient_fn(iterate),
            error=F.coalesce(F.max("error"), F.lit(0.0)),
            along=F.sum(F.col("move") * gradient_delta),
            across=F.sum(gradient_delta * gradient_delta / curvature),
        )
        if metrics["error"] <= tolerance:
            return state.select(*params.columns, "value")
        step_size = (
            metrics["along"] / metrics["across"] if metrics["along"] > 0 else 1.0
        )
        update = -step_size * gradient / curvature
        clipped_update = F.greatest(F.least(update, F.lit(max_move)), F.lit(-max_move))
        iterate = state.select(
            *params.columns,
            (F.col("value") + clipped_update).alias("value"),
            clipped_update.alias("move"),
            gradient.alias("last_gradient"),
        )
    raise ArithmeticError(
        f"Still {metrics['error']} from the minimum after {_MAX_ITERATIONS} steps."
    )
