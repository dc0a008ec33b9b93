"""Strict CSV parsing: cast and validate lines of text against a table spec.

Spark's CSV reader accepts stray quotes, padded numbers and loosely formatted dates, and cannot report
which field of a rejected line was invalid. This module splits each line according to RFC 4180 (one
record per line) and reports every validation error. An empty field, quoted or not, is null. Whitespace
is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.text import null_if_in
from tripmill.operators.reshape import compute_once
from tripmill.schema import Field, TableSpec

# Possessive quantifiers keep the match linear in the length of the line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

# Required text format for each type. Spark's casts alone are much more permissive.
_TYPE_PATTERNS = {
    "smallint": r"-?\d+",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "decimal": r"-?\d+(\.\d+)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the ``line`` column of ``lines_df`` into typed columns, skipping headers and blank lines.

    Adds the columns of ``spec`` and ``problems``, which is null for a valid line. Otherwise it lists
    ``column:rule`` pairs, the rule being a field's first failure among ``not_null``, ``type``,
    ``length`` and ``check``. A line with the wrong field count or malformed quoting gets ``*:shape``.
    """
    line = F.col("line")
    data_lines_df = lines_df.filter(
        (line != ",".join(spec.columns)) & (F.trim(line) != "")
    )
    split_df = compute_once(
        data_lines_df, _fields=_split_fields(line, len(spec.fields))
    )
    unquoted_df = split_df.withColumns(
        {
            _raw_column_name(field): _unquote(F.get("_fields", i))
            for i, field in enumerate(spec.fields)
        }
    )
    typed_df = unquoted_df.withColumns(
        {field.name: _cast_field(field) for field in spec.fields}
    )

    row_checks = [check for check in spec.checks if check.name not in spec.columns]
    validation_errors = F.concat_ws(
        ",",
        *(_validate_field(field, spec) for field in spec.fields),
        *(
            F.when(~F.expr(check.condition), f"{check.name}:check")
            for check in row_checks
        ),
    )
    is_well_formed = F.array_size("_fields") == len(spec.fields)
    validated_df = compute_once(
        typed_df,
        problems=F.when(is_well_formed, validation_errors).otherwise("*:shape"),
    )
    return validated_df.select(
        *lines_df.columns,
        *spec.columns,
        null_if_in(F.col("problems"), "").alias("problems"),
    )


def explode_problems(parsed_df: DataFrame) -> DataFrame:
    """Return one row per validation error, with its ``column_name`` and ``rule``."""
    exploded_df = parsed_df.withColumn("problem", F.explode(F.split("problems", ",")))
    return exploded_df.withColumns(
        {
            "column_name": F.substring_index("problem", ":", 1),
            "rule": F.substring_index("problem", ":", -1),
        }
    ).drop("problem", "problems")


def format_unquoted_line(spec: TableSpec) -> Column:
    """Format the typed values as an unquoted CSV line. A raw line equal to this does not need to be stored."""
    return F.concat_ws(
        ",",
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in spec.columns),
    )


def _split_fields(line: Column, width: int) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{width - 1}}}\z"
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _raw_column_name(field: Field) -> str:
    """Return the name of the temporary column that holds a field's raw text during validation."""
    return f"_text_{field.name}"


def _cast_field(field: Field) -> Column:
    """Cast a field to its type, rounding half away from zero. Return null on malformed input or overflow."""
    raw_value = F.col(_raw_column_name(field))
    pattern = _TYPE_PATTERNS.get(field.type.partition("(")[0])
    typed_value = raw_value.try_cast(field.type)
    return (
        F.when(raw_value.rlike(rf"\A{pattern}\z"), typed_value)
        if pattern
        else typed_value
    )


def _validate_field(field: Field, spec: TableSpec) -> Column:
    raw_value = F.col(_raw_column_name(field))
    error = F.when(
        raw_value.isNull(), None if field.nullable else f"{field.name}:not_null"
    )
    error = error.when(F.col(field.name).isNull(), f"{field.name}:type")
    if field.max_length is not None:
        error = error.when(
            F.length(raw_value) > field.max_length, f"{field.name}:length"
        )
    for check in spec.checks:
        if check.name == field.name:
            error = error.when(~F.expr(check.condition), f"{field.name}:check")
    return error
