"""Least-squares aggregates that return null or an exact value, never NaN, for degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    lit,
    regr_intercept,
    regr_slope,
    signum,
    stddev_pop,
    try_divide,
    when,
)


class LineFit:
    """Unweighted linear regression of ``y`` on ``x``, per group or, with ``over``, per window.

    All statistics are null unless ``x`` has at least two distinct values. Constant columns are detected
    by comparing min and max, because a variance merged from several tasks may not be exactly 0.
    """

    def __init__(self, x: str, y: str, over: WindowSpec | None = None) -> None:
        self._x = col(x)
        self._y = col(y)
        self._window = over

    @property
    def slope(self) -> Column:
        return self._guarded(self._of(regr_slope(self._y, self._x)), if_flat=lit(0.0))

    @property
    def intercept(self) -> Column:
        constant_y = self._of(F.min(self._y))
        return self._guarded(
            self._of(regr_intercept(self._y, self._x)), if_flat=constant_y
        )

    @property
    def r(self) -> Column:
        """Pearson correlation; null if ``y`` is constant."""
        return self._guarded(self._correlation(), if_flat=lit(None))

    @property
    def r2(self) -> Column:
        """Coefficient of determination; 1.0 if ``y`` is constant, since a horizontal line fits exactly."""
        return self._guarded(F.pow(self._correlation(), 2), if_flat=lit(1.0))

    def _correlation(self) -> Column:
        stddev_product = self._of(stddev_pop(self._x)) * self._of(stddev_pop(self._y))
        r = try_divide(self._of(covar_pop(self._x, self._y)), stddev_product)
        return when(F.abs(r) > 1, signum(r)).otherwise(r)

    def _guarded(self, value: Column, if_flat: Column) -> Column:
        return when(
            self._varies(self._x), when(self._varies(self._y), value).otherwise(if_flat)
        )

    def _varies(self, value: Column) -> Column:
        return self._of(F.min(value)) < self._of(F.max(value))

    def _of(self, aggregate: Column) -> Column:
        return aggregate if self._window is None else aggregate.over(self._window)
