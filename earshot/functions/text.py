"""Expressions that normalize and parse raw strings. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim, try_to_date, when

# Matches dates such as "Mar 9, 2019", with English month abbreviations.
_SIGNUP_DATE_PATTERN = (
    r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{1,2}, (?!0000)\d{4}\z"
)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name so that its variants match."""
    return null_if_empty(lower(trim(name)))


def parse_gender(text: Column) -> Column:
    """Parse a case-insensitive gender code as ``m`` or ``f``."""
    return when(text.isin("m", "M"), "m").when(text.isin("f", "F"), "f")


def parse_age(text: Column) -> Column:
    """Parse a string of one to three digits as an integer."""
    return when(text.rlike(r"^\d{1,3}\z"), text.try_cast("int"))


def parse_signup(text: Column) -> Column:
    """Parse a valid date formatted exactly like ``Mar 9, 2019``."""
    return when(text.rlike(_SIGNUP_DATE_PATTERN), try_to_date(text, "MMM d, yyyy"))
