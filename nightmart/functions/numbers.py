"""Integer coercion, and arithmetic whose null and zero handling is independent of ANSI mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnan,
    length,
    lit,
    ltrim,
    raise_error,
    regexp_extract,
    rint,
    rpad,
    rtrim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

MAX_DECIMAL_PRECISION = 38

_SUM_DIGITS = 26
_BIGINT_DIGITS = 19
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
# Capture groups: sign, integer part, fractional part, exponent.
_NUMBER_PATTERN = (
    r"\A\s*+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\s*+\z"
)


def fill_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def get_sum_type(df: DataFrame, column: str) -> DataType:
    """Return a type wide enough to sum a column, and re-aggregate those sums, without rounding."""
    source_type = df.schema[column].dataType
    if isinstance(source_type, FloatType | DoubleType):
        return DoubleType()
    precision, scale = (
        (source_type.precision, source_type.scale)
        if isinstance(source_type, DecimalType)
        else (0, 0)
    )
    return DecimalType(
        min(max(precision, _SUM_DIGITS + scale), MAX_DECIMAL_PRECISION), scale
    )


def money_total(amount: Column | str, as_type: DataType) -> Column:
    """Sum the non-null amounts as ``as_type`` (see `get_sum_type`); return 0 if there are none."""
    return fill_zero(F.sum(amount)).cast(as_type)


def coerce_integer(value: Column, source_type: DataType = StringType()) -> Column:
    """Coerce a loosely typed number to a nullable bigint.

    ``12.0``, ``' 0012 '`` and ``'1.2E1'`` all become 12, and non-numeric values become null. A
    fractional value or 64-bit overflow fails the job, since a rounded key would reference a
    different record.
    """
    if isinstance(source_type, IntegralType):
        return value.cast("bigint")
    if isinstance(source_type, FloatType | DoubleType):
        return _float_to_integer(value.cast("double"))
    return _text_to_integer(value.cast("string"))


def _float_to_integer(value: Column) -> Column:
    is_valid_bigint = (rint(value) == value) & (value >= -(2.0**63)) & (value < 2.0**63)
    return (
        when(value.isNull() | isnan(value), lit(None))
        .when(is_valid_bigint, value.try_cast("bigint"))
        .otherwise(_raise_invalid_integer(value))
    )


def _text_to_integer(text: Column) -> Column:
    """Parse a bigint with string operations, as casting via decimal or double loses precision."""
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, n) for n in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fractional_part), lit("0"))
    significant_digits = rtrim(digits, lit("0"))
    integer_length = (
        length(digits)
        - length(fractional_part)
        + fill_zero(exponent.try_cast("double"))
    )
    integer_text = when(
        integer_length.between(length(significant_digits), _BIGINT_DIGITS),
        concat(sign, rpad(significant_digits, integer_length.try_cast("int"), "0")),
    )
    return (
        when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(text.isNull() | ~text.rlike(_NUMBER_PATTERN), lit(None))
        .when(digits == "", lit(0))
        .otherwise(
            coalesce(integer_text.try_cast("bigint"), _raise_invalid_integer(text))
        )
    )


def _raise_invalid_integer(value: Column) -> Column:
    return raise_error(concat(lit("Not a whole 64-bit number: "), value.cast("string")))
