"""DuckDB reference queries for parsing and validating raw CSV exports."""

_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

# Maps each trip column to its SQL type and the regex that its raw value must match.
_COLUMN_SPECS = {
    "id": ("VARCHAR", ".*"),
    "vendor_id": ("BIGINT", _INTEGER_PATTERN),
    "pickup_datetime": ("TIMESTAMP", _TIMESTAMP_PATTERN),
    "dropoff_datetime": ("TIMESTAMP", _TIMESTAMP_PATTERN),
    "passenger_count": ("INTEGER", _INTEGER_PATTERN),
    "pickup_longitude": ("DOUBLE", _DECIMAL_PATTERN),
    "pickup_latitude": ("DOUBLE", _DECIMAL_PATTERN),
    "dropoff_longitude": ("DOUBLE", _DECIMAL_PATTERN),
    "dropoff_latitude": ("DOUBLE", _DECIMAL_PATTERN),
    "store_and_fwd_flag": ("VARCHAR", ".*"),
    "trip_duration": ("BIGINT", _INTEGER_PATTERN),
}

_DATA_LINES_CTES = """
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM trip_lines),
headers AS (
    SELECT file_name, line_text AS header_text, fields AS names FROM split_lines WHERE line_no = 1),
body AS (
    SELECT * REPLACE (list_transform(
        fields, lambda f: CASE WHEN f NOT IN ('', 'NA', 'NaN', 'NULL') THEN f END) AS fields)
    FROM split_lines JOIN headers USING (file_name) WHERE line_no > 1)"""


def _raw_field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


_PARSED_COLUMNS = ", ".join(
    f"CASE WHEN regexp_full_match({_raw_field_sql(name)}, '{pattern}') "
    f"THEN try_cast({_raw_field_sql(name)} AS {data_type}) END AS {name}"
    for name, (data_type, pattern) in _COLUMN_SPECS.items()
)
_HAS_INVALID_VALUE = " OR ".join(
    f"({_raw_field_sql(name)} IS NOT NULL AND {name} IS NULL)" for name in _COLUMN_SPECS
)

CHECKED_LINES_CTES = f"""{_DATA_LINES_CTES},
checked AS (
    SELECT *, CASE WHEN line_text = '' THEN 'blank'
                   WHEN line_text = header_text THEN 'repeated_header'
                   WHEN len(fields) <> len(names) THEN 'field_count'
                   WHEN id IS NULL THEN 'no_id'
                   WHEN {_HAS_INVALID_VALUE} THEN 'bad_value'
                   ELSE 'accepted' END AS outcome
    FROM (SELECT *, {_PARSED_COLUMNS} FROM body)),
accepted AS (SELECT file_name, {", ".join(_COLUMN_SPECS)} FROM checked WHERE outcome = 'accepted')"""

INGESTED_TRIPS = f"WITH {CHECKED_LINES_CTES} SELECT * FROM accepted"

LINE_OUTCOMES = f"""
WITH {CHECKED_LINES_CTES}
SELECT file_name, outcome, count(*) AS n_lines, min(line_no) AS first_line_no
FROM checked GROUP BY ALL"""

INFERRED_TYPES = f"""
WITH {_DATA_LINES_CTES},
named AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM headers),
texts AS (
    SELECT file_name, unnest(names) AS column_name, unnest(fields) AS text
    FROM body WHERE line_text <> '' AND len(fields) = len(names))
SELECT file_name, column_name, column_no::INTEGER AS column_no, count(text) AS n_values,
       CASE WHEN bool_and(regexp_full_match(text, '{_INTEGER_PATTERN}'))
                 AND count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '{_DECIMAL_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM named LEFT JOIN texts USING (file_name, column_name)
GROUP BY file_name, column_name, column_no"""
