"""Monetary sums, the two rounding modes, and guards against non-finite values."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_AMOUNT_SCALE = 1000.0
# Up to this magnitude, a double's representation error is well below 0.001.
_MAX_PRECISE_VALUE = 1e12


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sum_amounts(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts without floating-point drift; return null if there are none.

    A plain sum depends on row order, which can change how a total ending in a half cent rounds.
    This sums integer thousandths, which is exact up to a total of 9e12, and separately sums the
    residuals and any very large or non-finite values. Re-aggregating the results stays exact.
    The cost is one extra double per group, whereas a decimal column allocates an object per row.
    """
    amount = _to_column(amount)
    thousandths = F.when(
        F.abs(amount) < _MAX_PRECISE_VALUE, F.rint(amount * _AMOUNT_SCALE)
    ).otherwise(0.0)
    scaled_sum = F.sum(thousandths)
    residual_sum = F.sum(amount - thousandths / _AMOUNT_SCALE)
    if window is not None:
        scaled_sum = scaled_sum.over(window)
        residual_sum = residual_sum.over(window)
    return scaled_sum / _AMOUNT_SCALE + residual_sum


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round the value's decimal representation, with ties away from zero: 3.005 gives 3.01.

    Equivalent to Spark's ``round``, which allocates a decimal object for every value. Only very
    large values and near-ties need one; the rest take a path that is several times faster.
    """
    value, scale = _to_column(value), 10.0**decimals
    scaled = value * scale
    nearest = F.rint(scaled) + 0.0  # Adding zero normalises -0.0 to 0.0
    use_fast_path = (F.abs(scaled) < _MAX_PRECISE_VALUE) & (
        F.abs(scaled - nearest) < 0.499
    )
    return F.when(use_fast_path, nearest / scale).otherwise(F.round(value, decimals))


def round_cents(amount: Column | str) -> Column:
    """Round to cents, with ties away from zero: -0.125 gives -0.13."""
    return round_half_up(amount, 2)


def round_cents_upward(amount: Column | str) -> Column:
    """Round to cents, with ties towards positive infinity: -0.125 gives -0.12 and NaN gives 0.

    Amounts too large to have a fractional part are returned unchanged.
    """
    amount = _to_column(amount)
    skip_rounding = ~F.isnan(amount) & (F.abs(amount) >= 2.0**52)
    return F.when(skip_rounding, amount).otherwise(
        F.floor(amount * 100.0 + 0.5) / 100.0
    )


def rounded_total(amount: Column | str) -> Column:
    """Sum the amounts exactly, then round once to cents, with ties away from zero."""
    return round_cents(sum_amounts(amount))


def mean_of(value: Column | str) -> Column:
    """Return a mean aggregate that has no rounding error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; return null for null input."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
