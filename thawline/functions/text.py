"""Column expressions for titles, names and raw text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    date_format,
    lit,
    lower,
    regexp_extract_all,
    to_date,
    trunc,
    when,
)

WHITE_SPACE = " \t\n\r\x0b\x0c"

# English month names, as they appear in the titles of dated events.
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH = "|".join([*MONTHS, *(month[:3] for month in MONTHS)])

# Title patterns for list pages (case-insensitive) and for pages about a year or date (case-sensitive).
LIST_TITLE_PATTERN = r"(?i)(lists?|index|rosters?|glossary) of |discography|line-up"
DATED_TITLE_PATTERN = rf"(^|\?|(,|{_MONTH})\s+)[0-9]|\s(in|before|at the)\s+[0-9]{{4}}"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's `trim` strips spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def clean_title(title: Column | str) -> Column:
    """Strip the whitespace and quotes that exports add around a title."""
    return btrim(trim_whitespace(title), lit('"'))


def is_list_like(title: Column) -> Column:
    """Check whether a cleaned title denotes a list page. Null titles return false."""
    return coalesce(title.rlike(LIST_TITLE_PATTERN), lit(False))


def is_dated(title: Column) -> Column:
    """Check whether a cleaned title refers to a year or date. Null titles return false."""
    # Check for a digit first: most titles have none, and this is much cheaper than the date pattern.
    return coalesce(title.rlike("[0-9]") & title.rlike(DATED_TITLE_PATTERN), lit(False))


def tokens(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def parse_digits(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of 1 to `max_digits` ASCII digits as a long. Return null for anything else."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month, which is a cheap grouping key."""
    return trunc(to_date(timestamp), "month")


def month_label(date: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date, "yyyy-MM")
