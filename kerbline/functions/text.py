"""Strict CSV field parsing, without trimming or format inference. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when
from pyspark.sql.types import DataType, DoubleType, IntegralType, TimestampNTZType

# Strings treated as missing values.
NULL_TOKENS = ("", "NA", "NaN", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def split_fields(line: str) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    raw_fields = f"regexp_extract_all({line} || ',', r'{_CSV_FIELD_PATTERN}', 1)"
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted_fields = f"""transform({raw_fields}, field -> if(field LIKE '"%"', {unescaped}, field))"""
    return expr(f"""if(contains({line}, '"'), {unquoted_fields}, split({line}, ','))""")


def nullify_missing(field: Column) -> Column:
    """Replace any of the `NULL_TOKENS` with null."""
    return when(~field.isin(*NULL_TOKENS), field)


def is_decimal(text: str) -> Column:
    return expr(text).rlike(_DECIMAL_PATTERN)


def parse_as(text: str, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null if it is invalid.

    Integers must be in range, doubles finite, and timestamps valid `yyyy-MM-dd HH:mm:ss` values.
    """
    value = f"try_cast({text} AS {data_type.simpleString()})"
    if isinstance(data_type, IntegralType):
        is_valid = f"{text} RLIKE r'{_INTEGER_PATTERN}'"
    elif isinstance(data_type, DoubleType):
        is_valid = (
            f"{text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('infinity')"
        )
    elif isinstance(data_type, TimestampNTZType):
        is_valid = f"{text} RLIKE r'{_TIMESTAMP_PATTERN}'"
    else:
        is_valid = "true"
    return expr(f"CASE WHEN {is_valid} THEN {value} END")
