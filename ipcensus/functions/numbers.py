"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use a wide type until the final aggregation: a partial sum may overflow 64 bits even if the
# total does not.
SUM_TYPE = "decimal(38, 0)"


def parse_integer_if_matches(text: Column, pattern: str) -> Column:
    """Cast the text to long if it matches a pattern of digits and whitespace; null otherwise.

    Only matching values are cast, because ``try_cast`` incurs an exception on every failure.
    """
    return F.when(text.rlike(pattern), text.try_cast("long"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers without the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor`` for non-negative integers."""
    return floor_div(dividend + (divisor - 1), divisor)


def to_decimal(count: Column | str) -> Column:
    """Cast a 64-bit count to decimal to avoid overflow in sums and products."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20, 0)")


def exact_sum_sql(column: str) -> str:
    """Build SQL that sums a 64-bit column as a decimal, without overflow in any row order.

    Per-row decimal addition is slow, so each value is split into three bit slices that are summed
    as plain integers.
    """
    slices = {42: f"shiftright({column}, 42)"}
    slices |= {
        shift: f"shiftright({column}, {shift}) & {(1 << 21) - 1}" for shift in (21, 0)
    }
    terms = [
        f"CAST(sum({expr}) AS DECIMAL(20, 0)) * {1 << shift}"
        for shift, expr in slices.items()
    ]
    return f"CAST({' + '.join(terms)} AS {SUM_TYPE})"


def exact_sum(column: str) -> Column:
    """Return :func:`exact_sum_sql` as an aggregate column expression."""
    return F.expr(exact_sum_sql(column))
