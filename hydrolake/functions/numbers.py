"""Exact fixed-point arithmetic on readings.

Published metrics treat readings as decimals with six places, so results do not depend on
summation order. Spark's decimal type would work, but casting and summing it is about ten times
slower than summing doubles. Each reading is therefore split into its nearest integer and a
remainder in millionths. Both parts are integers and sum exactly in primitive aggregation
buffers; decimals are only needed once per group, for the final division.

Functions take column names. Those used by persistent views also have SQL variants (`*_sql`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrolake.functions.figures import Figure

MILLION = 1_000_000

# Doubles represent every integer below this limit exactly and have no fractional part above it.
_EXACT_INTEGER_LIMIT = 2**53


def double_sql(value: float) -> str:
    """Format a finite double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def finite_sql(column: str) -> str:
    """Return the SQL expression for `finite`."""
    return f"if(abs({column}) < double('inf'), {column}, NULL)"


def finite(column: str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.expr(finite_sql(column))


def whole_part(column: str) -> Column:
    """Round a finite value to the nearest integer."""
    return F.rint(column)


def _millionths_part_sql(column: str) -> str:
    return f"bigint(rint(({column} - rint({column})) * {MILLION}))"


def millionths_part(column: str) -> Column:
    """Return a finite value minus its `whole_part`, in millionths."""
    return F.expr(_millionths_part_sql(column))


def from_parts(whole: Column, millionths: Column) -> Column:
    """Combine the integer and millionths parts of a sum or difference into the nearest double."""
    is_exact = F.abs(whole) < _EXACT_INTEGER_LIMIT
    return F.when(is_exact, (whole * MILLION + millionths) / MILLION).otherwise(whole)


def exact_difference(left: str, right: str) -> Column:
    """Return `left` minus `right` as six-place decimals, so 40.3 - 25.3 is exactly 15."""
    return from_parts(
        whole_part(left) - whole_part(right),
        millionths_part(left) - millionths_part(right),
    )


def _rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers, rounding half away from zero to two decimals.

    The denominator must be positive or null.
    """
    hundredths = f"((200 * abs({numerator}) + {denominator}) div (2 * {denominator}))"
    return f"(bigint(sign({numerator})) * {hundredths} / 100D)"


def _to_decimal_sql(int_expr: str) -> str:
    return f"CAST(bigint({int_expr}) AS DECIMAL(19, 0))"


def _rounded_parts_sql(whole: str, millionths: str, count: str) -> str:
    exact = _rounded_quotient_sql(
        f"({_to_decimal_sql(whole)} * {MILLION} + {millionths})",
        f"({_to_decimal_sql(count)} * {MILLION})",
    )
    return f"if(abs({whole}) < {_EXACT_INTEGER_LIMIT}, {exact}, try_divide({whole}, {count}))"


def rounded_mean(column: str) -> Figure:
    """Return the exact mean of the finite values, rounded half away from zero to two decimals."""
    value = finite_sql(column)
    parts = [
        ("sum", f"rint({value})"),
        ("sum", _millionths_part_sql(value)),
        ("count", value),
    ]
    return Figure(parts, _rounded_parts_sql)


def rounded_max(column: str) -> Figure:
    """Return the maximum finite value, rounded half away from zero to two decimals."""

    def finalize(max_expr: str) -> str:
        return _rounded_parts_sql(
            f"rint({max_expr})", _millionths_part_sql(max_expr), "1"
        )

    return Figure([("max", finite_sql(column))], finalize)


def rounded_percent_sql(count: str, total: str) -> str:
    """Build SQL for an exact percentage rounded to two decimals, or null if `total` is zero."""
    return f"if({total} > 0, {_rounded_quotient_sql(f'(100 * {count})', total)}, NULL)"


def percent(count: Column, total: Column) -> Column:
    """Return `count` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(count * 100, total)
