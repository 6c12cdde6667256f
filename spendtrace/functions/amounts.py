"""Arithmetic on monetary amounts.

Amounts are decimals, so sums don't depend on partitioning. Ratios are computed as doubles after
aggregation, because Spark would limit a decimal quotient to six decimal places.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from spendtrace.functions.columns import exprs

AMOUNT_TYPE = "decimal(18,6)"
AMOUNT_TOTAL_TYPE = "decimal(38,6)"
ONE_MICRO = "0.000001"

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def to_amount(value: str) -> str:
    """Build SQL to cast a double to a six-place decimal; null if NaN, infinite or abs >= 10^12."""
    # Spark casts a double to a decimal via a string. Nearly all amounts are a whole number of
    # micros with at most 15 digits, for which arithmetic gives the same result in half the time.
    micros = f"rint(({value}) * 1e6)"
    is_exact_micros = f"{micros} / 1e6 = {value} AND abs({value}) < 1e9"
    return f"if({is_exact_micros}, {micros_to_amount(f'bigint({micros})')}, try_cast({value} AS {AMOUNT_TYPE}))"


def micros_to_amount(micros: str) -> str:
    """Build SQL to convert micros (millionths) to an amount, without rounding to cents."""
    return f"CAST(try_cast({micros} AS decimal(18,0)) * {ONE_MICRO} AS {AMOUNT_TYPE})"


def parse_integer(text: str) -> Column:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return expr(
        f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"
    )


def parse_number(text: str) -> Column:
    """Parse a string as a finite double, or null. A plain cast would accept 'NaN' and '12d'."""
    number = f"try_cast({text} AS double)"
    is_finite = (
        f"{text} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('Infinity')"
    )
    return expr(f"if({is_finite}, {number}, NULL)")


def zero_if_null(value: str) -> Column:
    """Return the value, or 0 if it is null."""
    return expr(f"coalesce({value}, 0)")


def null_safe_sums(*columns: str, **named_exprs: str) -> list[Column]:
    """Build sum aggregates that ignore nulls and default to 0 on empty or all-null input.

    Positional columns keep their names; keyword expressions are aliased to their keyword.
    """
    exprs_by_alias = {column: column for column in columns} | named_exprs
    return exprs(
        **{name: f"coalesce(sum({value}), 0)" for name, value in exprs_by_alias.items()}
    )


def overflow_safe_sums(**named_exprs: str) -> list[Column]:
    """Build sums like `null_safe_sums`, but as doubles, for raw values of any finite magnitude.

    Magnitudes below 10^15 are summed exactly. Larger values could overflow a decimal, so they are
    summed as doubles.
    """

    def build_sum_sql(value: str) -> str:
        decimal_sum = (
            f"sum(if(abs({value}) < 1e15, try_cast({value} AS decimal(38,10)), NULL))"
        )
        double_sum = f"sum(if(abs({value}) < 1e15, NULL, double({value})))"
        return f"coalesce(double({decimal_sum}), 0) + coalesce({double_sum}, 0)"

    return exprs(**{name: build_sum_sql(value) for name, value in named_exprs.items()})


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide without rounding, returning null if the denominator is 0 or either operand is null."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def median_of_sorted(values: str) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    lower_index = f"(size({values}) - 1) div 2"
    upper_index = f"size({values}) div 2"
    return expr(
        f"(get({values}, int({lower_index})) + get({values}, int({upper_index}))) / 2"
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the type used in report output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: expr(f"double({name})") for name in decimal_columns})
