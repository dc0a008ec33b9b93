"""Column expressions for cleaning, matching, splitting and formatting strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-width match after each non-alphanumeric character.
WORD_START = r"(?<=[^\p{L}\p{N}])"

# Capitalised or caseless words separated by a single space, hyphen or apostrophe.
_CLEAN_WORD = r"[\p{Lu}\p{Lo}][\p{Ll}\p{Lo}]*+"
_ALREADY_CLEAN_PATTERN = rf"\A{_CLEAN_WORD}(?:[ '-]{_CLEAN_WORD})*+\z"


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive ASCII whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _capitalise(word: Column) -> Column:
    # Letters with multi-character case mappings (ß, İ) would change again on a second pass,
    # so keep them as a single character to make cleaning idempotent.
    initial = F.left(word, F.lit(1))
    upper_initial = F.upper(initial)
    lowered = F.lower(F.replace(word, F.lit("İ"), F.lit("i")))
    return F.concat(
        F.when(F.length(upper_initial) == 1, upper_initial).otherwise(initial),
        F.substr(lowered, F.lit(2)),
    )


def title_case(text: Column) -> Column:
    """Uppercase each letter not preceded by a letter or digit, and lowercase the rest.

    Spark's ``initcap`` only treats spaces as word boundaries, so it would return ``O'neil Mary-jane``.
    """
    return F.array_join(F.transform(F.split(text, WORD_START), _capitalise), "")


def clean_name(name: Column) -> Column:
    """Normalize the case and whitespace of a person's name.

    Most names are already clean, and the regex check is much cheaper than splitting and rebuilding them.
    """
    return F.when(name.rlike(_ALREADY_CLEAN_PATTERN), name).otherwise(
        title_case(collapse_spaces(name))
    )


def contains_ignoring_case(text: Column, term: str) -> Column:
    """Check whether ``text`` contains the literal substring ``term``, ignoring case."""
    return F.lower(text).contains(F.lower(F.lit(term)))


def null_if_in(text: Column, *placeholders: str) -> Column:
    """Replace the given missing-value placeholders with null."""
    return F.when(~text.isin(*placeholders), text)


def first_entry(text: Column) -> Column:
    """Return the first entry of a comma-separated string, with surrounding spaces trimmed."""
    return F.trim(F.substring_index(text, ",", 1))


def entries(text: Column) -> Column:
    """Split a comma-separated string into an array, trimming the spaces around each entry."""
    return F.transform(F.split(text, ","), lambda entry: F.trim(entry))


def pad_right(value: Column, width: int) -> Column:
    """Right-pad with spaces. Unlike ``rpad``, this never truncates longer values."""
    text = value.cast("string")
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def pad_left(value: Column, width: int) -> Column:
    """Left-pad with spaces. Unlike ``lpad``, this never truncates longer values."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def money_label(amount: Column, currency: str) -> Column:
    """Format an amount with its currency, thousands separators and two decimals, e.g. ``NPR 1,250.00``."""
    return F.concat(F.lit(f"{currency} "), F.format_number(amount, 2))
