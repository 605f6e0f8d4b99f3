"""Numeric expressions shared by the reports."""

# Sums of doubles accumulate floating-point error, which must not break a tie or look like a trade.
COMPARISON_DECIMALS = 6


def round_for_comparison(value: str) -> str:
    """Round `value` to the precision used for ranking and equality checks."""
    return f"round({value}, {COMPARISON_DECIMALS})"


def approx_equal(value: str, other: str) -> str:
    """Check equality after `round_for_comparison`. Rounding is slow, so only close values use it."""
    is_close = f"abs({value} - {other}) < 1e-{COMPARISON_DECIMALS - 2}"
    return f"({value} = {other} OR ({is_close} AND {round_for_comparison(value)} = {round_for_comparison(other)}))"


def finite(value: str) -> str:
    """Return `value`, or null if it is infinite or NaN."""
    return f"nullif(nullif(nanvl({value}, NULL), double('inf')), double('-inf'))"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return f"try_divide(100D * ({part}), {total})"
