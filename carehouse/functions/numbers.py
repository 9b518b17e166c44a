"""Parsing and aggregation of numbers and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_AMOUNT = r"\A-?\d++(?:\.\d++)?\z"


def rounded_integer(
    text: Column, min_value: int = -(2**31), max_value: int = 2**31 - 1
) -> Column:
    """Parse a decimal number and round half away from zero. Return null if it is invalid or rounds out of bounds."""
    # The double is only used for range checks, which keep extreme exponents out of the exact decimal cast.
    approx = text.try_cast("double")
    exact = text.try_cast("decimal(10,0)").try_cast("int")
    in_bounds = (approx > min_value - 0.5) & (approx < max_value + 0.5)
    return F.when(
        text.rlike(_DECIMAL_NUMBER) & in_bounds,
        F.when(F.abs(approx) < 0.1, 0).otherwise(exact),
    )


def spreadsheet_amount(text: Column) -> Column:
    """Parse an amount with dots as thousands separators and a decimal comma, rounded to the cent."""
    normalized = F.replace(F.replace(F.trim(text), F.lit(".")), F.lit(","), F.lit("."))
    return F.regexp_substr(normalized, F.lit(_AMOUNT)).try_cast(AMOUNT_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts exactly, ignoring nulls. Return 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, for example after an outer join or an empty sum."""
    return F.coalesce(value, F.lit(0))
