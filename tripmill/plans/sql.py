"""DuckDB SQL fragments shared by the packages' ``sql`` modules.

DuckDB divides decimals as doubles, so exact rounding is implemented with integer arithmetic.
"""

FARE = "CAST(round(base_fare * surge_multiplier + tip_amount - discount_amount, 2) AS DECIMAL(14,2))"

DURATION_MICROS = "(epoch_us(completed_at) - epoch_us(requested_at))"


def divide_half_up_sql(
    dividend: str, divisor: str, precision: int, scale: int = 2
) -> str:
    """Return SQL for ``dividend / divisor``, rounded half away from zero.

    The dividend must have at most ``scale`` decimal places.
    """
    scaled = f"CAST(({dividend}) * {10**scale} AS HUGEINT)"
    units = f"sign({scaled}) * ((2 * abs({scaled}) + {divisor}) // nullif(2 * {divisor}, 0))"
    return _units_to_decimal_sql(units, precision, scale)


def divide_half_even_sql(
    dividend: str, divisor: int, precision: int, scale: int
) -> str:
    """Return SQL that divides an integer ``dividend`` by ``divisor``, rounding half to even.

    The rounded quotient is the decimal's unscaled value, so 123 becomes 1.23 at scale 2.
    """
    quotient = f"(abs({dividend}) // {divisor})"
    remainder = f"(abs({dividend}) % {divisor})"
    rounds_up = f"2 * {remainder} > {divisor} OR (2 * {remainder} = {divisor} AND {quotient} % 2 = 1)"
    return _units_to_decimal_sql(
        f"sign({dividend}) * ({quotient} + CAST({rounds_up} AS INT))", precision, scale
    )


def _units_to_decimal_sql(units: str, precision: int, scale: int) -> str:
    return f"CAST(CAST({units} AS DECIMAL(30,0)) * {10**-scale} AS DECIMAL({precision},{scale}))"


def collapse_whitespace_sql(text: str) -> str:
    """Return SQL that collapses consecutive ASCII whitespace to a single space and trims the result."""
    return rf"trim(regexp_replace({text}, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')"


def clean_name_sql(name: str) -> str:
    """Return SQL that normalises a name by collapsing whitespace and converting it to title case."""
    tokens = (
        rf"regexp_extract_all({collapse_whitespace_sql(name)}, '[\pL\pN]+|[^\pL\pN]')"
    )
    return f"coalesce(array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN {tokens}], ''), '')"
