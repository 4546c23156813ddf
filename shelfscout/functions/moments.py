"""Moments of two columns and the statistics derived from them.

Moments are mergeable, so they can be computed per product, query or micro-batch and combined later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A column whose range is within this rounding tolerance is treated as constant.
ZERO_VARIANCE_TOLERANCE = 1e-12

# Moment name -> (aggregate function, SQL expression template).
_MOMENTS = {
    "n": ("sum", "{weight}"),
    "sum_x": ("sum", "{weight} * {x}"),
    "sum_y": ("sum", "{weight} * {y}"),
    "sum_xx": ("sum", "{weight} * {x} * {x}"),
    "sum_yy": ("sum", "{weight} * {y} * {y}"),
    "sum_xy": ("sum", "{weight} * {x} * {y}"),
    "min_x": ("min", "{x}"),
    "max_x": ("max", "{x}"),
    "min_y": ("min", "{y}"),
    "max_y": ("max", "{y}"),
}


@dataclass(frozen=True)
class Moments:
    """Moments of the double columns ``x`` and ``y``, with optional frequency weights in the column ``weight``.

    Output columns are prefixed with ``x``, so several sets of moments can share one aggregation.
    """

    x: str = "cosine"
    y: str = "score"
    weight: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{self.x}_{name} {'bigint' if name == 'n' else 'double'}"
            for name in _MOMENTS
        )

    def of_rows(self) -> list[Column]:
        """Return aggregate expressions that compute the moments from input rows."""
        columns = {"x": self.x, "y": self.y, "weight": self.weight or "1"}
        return [
            F.expr(f"{agg_func}({template.format(**columns)}) AS {self.x}_{name}")
            for name, (agg_func, template) in _MOMENTS.items()
        ]

    def merged(self) -> list[Column]:
        """Return aggregate expressions that merge partially aggregated moments."""
        return [
            F.expr(f"{agg_func}({self.x}_{name}) AS {self.x}_{name}")
            for name, (agg_func, _) in _MOMENTS.items()
        ]

    def count(self) -> Column:
        return self._formula("coalesce({n}, 0L)")

    def mean_x(self) -> Column:
        return self._formula("{sum_x} / {n}")

    def mean_y(self) -> Column:
        return self._formula("{sum_y} / {n}")

    def mean_squared_difference(self) -> Column:
        return self._formula("abs({sum_xx} - 2 * {sum_xy} + {sum_yy}) / {n}")

    def correlation(self) -> Column:
        """Return the Pearson correlation, or null if either column is constant (where Spark's ``corr`` would fail)."""
        covariance = self._formula("{sum_xy} - {sum_x} * {sum_y} / {n}")
        deviation_x = self._formula(
            "sqrt(greatest({sum_xx} - {sum_x} * {sum_x} / {n}, 0D))"
        )
        deviation_y = self._formula(
            "sqrt(greatest({sum_yy} - {sum_y} * {sum_y} / {n}, 0D))"
        )
        has_variance = (
            self._formula("least({max_x} - {min_x}, {max_y} - {min_y})")
            > ZERO_VARIANCE_TOLERANCE
        )
        # Keep the result within [-1, 1] despite rounding error.
        return F.when(
            has_variance,
            F.try_divide(
                covariance, F.greatest(deviation_x * deviation_y, F.abs(covariance))
            ),
        )

    def _formula(self, template: str) -> Column:
        return F.expr(
            template.format(**{name: f"{self.x}_{name}" for name in _MOMENTS})
        )
