"""Exact totals, ratios and rounding for money and quantities.

Decimal arithmetic keeps results deterministic, regardless of the order in which tasks aggregate rows.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM_TYPE = "decimal(28,2)"
UNITS_SUM_TYPE = "decimal(28,3)"
COST_SUM_TYPE = "decimal(28,7)"

Operand = Column | str | int


def as_column(operand: Operand) -> Column:
    """Convert a column name, integer literal or Column to a Column."""
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def zero_if_null(value: Operand) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def total(value: Operand) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(as_column(value)))


def fixed_point_sum(amount_col: str, scale: int) -> Column:
    """Like `total`, but sum a column with `scale` decimal places as scaled integers, such as cents or thousandths.

    Spark sums high-precision decimals as objects. With nearly as many groups as rows, this is almost twice as fast.
    """
    scaled_sum = total((F.col(amount_col) * 10**scale).cast("long"))
    return (scaled_sum * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(28,{scale})")


def truncate(value: Operand) -> Column:
    """Truncate the value to an integer, rounding toward zero."""
    return as_column(value).cast("long")


def line_cost() -> Column:
    """Return the cost of goods sold for a ticket line, or null if `units` or `unit_cost` is null."""
    return (F.col("units") * F.col("unit_cost")).cast(COST_SUM_TYPE)


def gross_margin(net_sales: Operand, cost: Operand) -> Column:
    """Return net sales minus cost. Operands are cast to a lower precision first so Spark doesn't reduce the scale."""
    return (
        as_column(net_sales).cast(MONEY_SUM_TYPE) - as_column(cost).cast(COST_SUM_TYPE)
    ).cast(COST_SUM_TYPE)


def line_margin() -> Column:
    """Return the gross margin of a ticket line, or null if any of its measures is null."""
    return gross_margin("net_amount", line_cost())


def multiply_cost(cost: Operand, count: Operand) -> Column:
    """Multiply a cost or margin by `count`. Unlike plain multiplication, this preserves all seven decimal places."""
    return as_column(cost).cast("decimal(24,7)") * as_column(count).cast(
        "decimal(13,0)"
    )


def truncated_ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the exact quotient rounded toward zero, or null if the denominator is 0."""
    return F.call_function(
        "div", as_column(numerator), F.nullifzero(as_column(denominator))
    )


def rounded_ratio(numerator: Operand, denominator: Operand, scale: int = 0) -> Column:
    """Return the exact quotient rounded half-even, or null if the denominator is 0.

    Rounding uses the exact remainder, so a near-tie is never treated as a tie.
    The result is a bigint for scale 0 and a double otherwise.
    """
    dividend = as_column(numerator).cast("decimal(31,7)") * F.lit(10**scale).cast(
        f"decimal({scale + 1},0)"
    )
    divisor = as_column(denominator).cast("decimal(31,7)")
    quotient = F.call_function("div", dividend, divisor)
    midpoint_diff = F.abs(dividend % divisor) * 2 - F.abs(divisor)
    away_from_zero = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 != 0))
    adjustment = (
        F.when(~away_from_zero, 0)
        .when((dividend > 0) == (divisor > 0), 1)
        .otherwise(-1)
    )
    rounded = F.when(divisor != 0, quotient + adjustment)
    return rounded / 10**scale if scale else rounded


def percent(numerator: Operand, denominator: Operand, scale: int = 1) -> Column:
    """Return the ratio as a percentage rounded half-even, or null if the denominator is 0."""
    return rounded_ratio(as_column(numerator) * 100, denominator, scale)


def truncated_percent(numerator: Operand, denominator: Operand) -> Column:
    """Return the ratio as an integer percentage rounded toward zero, or null if the denominator is 0."""
    return truncated_ratio(as_column(numerator) * 100, denominator)


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clipped_log1p(value: Operand) -> Column:
    """Return ln(1 + value), treating negative and null values as 0."""
    return F.log1p(F.greatest(as_column(value).cast("double"), F.lit(0.0)))
