"""SQL UDFs that match the jobs' column functions where Spark's built-ins would give different results."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripmill.functions.text import WORD_START

_UPPER_INITIAL_SQL = (
    "if(length(upper(left(word, 1))) = 1, upper(left(word, 1)), left(word, 1))"
)
_LOWER_REST_SQL = "substr(lower(replace(word, 'İ', 'i')), 2)"


def _title_case(text: str) -> str:
    return f"array_join(transform(split({text}, r'{WORD_START}'), word -> concat({_UPPER_INITIAL_SQL}, {_LOWER_REST_SQL})), '')"


# Maps each function signature to its SQL body.
_FUNCTIONS = {
    "title_case(text STRING)": _title_case("text"),
    "clean_name(name STRING)": _title_case(r"trim(regexp_replace(name, r'\s+', ' '))"),
    "day_of_week(moment TIMESTAMP_NTZ)": "dayofweek(moment) - 1",
    "seconds_between(start TIMESTAMP_NTZ, finish TIMESTAMP_NTZ)": "CAST(finish - start AS DECIMAL(18,6))",
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs for this session. Spark inlines them, so they add no call overhead."""
    for signature, body in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
