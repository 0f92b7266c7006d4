"""Numeric trip features derived from the label, the store-and-forward flag and other columns."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, lit, try_divide

from kerbline.functions.geometry import haversine_km
from kerbline.schema import STORE_AND_FWD_FLAG, LABEL


def flag_as_int() -> Column:
    """Encode the store-and-forward flag as 1 if exactly 'Y', otherwise 0 (including null)."""
    return expr(f"int({STORE_AND_FWD_FLAG} <=> 'Y')")


def log_duration() -> Column:
    """Return ln(duration + 1), or null if the duration is negative."""
    return expr(f"CASE WHEN {LABEL} >= 0 THEN log1p({LABEL}) END")


def trip_speed() -> Column:
    """Return the speed in m/s over the great-circle distance, or null if the duration is zero."""
    return try_divide(1000 * haversine_km(), col(LABEL))


def quoted(column: str) -> str:
    """Backtick-quote a column name so that dots and spaces are safe in SQL or `select`."""
    return "`" + column.replace("`", "``") + "`"


def number_sql(column: str) -> str:
    """Return SQL that casts a column to double. NaN becomes null so it cannot skew a sum or max."""
    return f"nanvl(double({quoted(column)}), NULL)"


def mean_sql(value: str) -> str:
    """Return SQL for a numerically stable mean of large, low-variance values such as coordinates.

    A naive sum over millions of rows loses precision. Integer parts sum exactly, so they are
    averaged separately from the remainders.
    """
    return f"avg(rint({value})) + avg({value} - rint({value}))"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def polynomial_terms(columns: Sequence[str], degree: int = 2) -> dict[str, Column]:
    """Return all products of up to `degree` columns, lowest degree first, named like `a_x_b`."""
    return {
        "_x_".join(factors): reduce(operator.mul, map(col, factors))
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(columns, term_degree)
    }


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from JSON, avoiding the JVM call per element that `lit` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def array_literal_sql(values: Sequence, element_type: str) -> str:
    """Return the SQL equivalent of `constant_array`, for numbers and lists of numbers."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"
