"""Expressions that parse strings into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Placeholders that spreadsheets and scripts write for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for malformed or out-of-range values.

    Surrounding spaces are ignored, except for string types. Integers are truncated and decimals round
    half away from zero. A plain cast would be too lenient: it accepts ``2024`` as a date.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(_NUMBER_PATTERN),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    if isinstance(data_type, DecimalType):
        return when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def exceeds_scale(text: Column, data_type: DataType) -> Column:
    """Check whether a numeric string has more decimal places than the type's scale, ignoring trailing zeros."""
    if not isinstance(data_type, IntegralType | DecimalType):
        return lit(False)
    return text.rlike(rf"\.[0-9]{{{getattr(data_type, 'scale', 0)}}}0*[1-9]")
