"""String cleaning and extraction functions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def remove_dashes(text: Column) -> Column:
    """Remove every '-' from the text."""
    return F.translate(text, "-", "")


def pieces(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping whitespace and empty tokens. Return null for null or empty input."""
    return F.split(empty_to_null(text), re.escape(separator))


def title_year(title: Column) -> Column:
    """Extract the four-digit year between a title's last '(' and last ')', or return null if there is no match."""
    return empty_to_null(F.regexp_extract(title, r"\((\d{4})\)[^()]*\z", 1)).cast("int")


def dashed_ssn(ssn: Column) -> Column:
    """Format an SSN as 123-45-6789. Return null unless it is exactly nine digits after removing dashes."""
    digits = remove_dashes(ssn)
    return F.when(
        digits.rlike(r"\A\d{9}\z"),
        F.regexp_replace(digits, r"(\d{3})(\d{2})(\d{4})", "$1-$2-$3"),
    )


def words(text: Column) -> Column:
    """Tokenize text into maximal runs of Unicode letters, preserving case."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
