"""Report periods: months from printed names, file names and season labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from agripanel.functions.text import trim_unicode

# English month names, January to December; their first three letters are the short forms.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# The default study span of the panel, first and last month included.
SPAN_START = dt.date(2020, 1, 1)
SPAN_END = dt.date(2024, 12, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name_to_number() -> Column:
    lookup = {}
    for i, name in enumerate(MONTH_NAMES, start=1):
        lookup[name.lower()] = i
        lookup[name[:3].lower()] = i
    pairs = []
    for k, v in lookup.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def month_number(name: Column | str) -> Column:
    """1..12 from a full or three-letter English month name in any case; else null."""
    return F.try_element_at(_name_to_number(), F.lower(trim_unicode(name)))


def full_month_number(name: Column | str) -> Column:
    """1..12 from an exact, capitalised full month name (after trimming); else null."""
    pairs = []
    for i, n in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(n), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), trim_unicode(name))


def safe_month(year: Column, month: Column) -> Column:
    """First day of the month, or null when year or month is missing or out of range.

    Both often come from costly text patterns, and Spark works out an expression anew wherever it is named.
    """
    zero = F.lit(0)
    return F.when(year.between(1, 9999), F.try_make_timestamp_ntz(year, month, F.lit(1), zero, zero, zero).cast("date"))


def year_from_text(year: Column | str) -> Column:
    """A printed year: four digits, optionally followed by '.0'; else null."""
    t = trim_unicode(year)
    return F.when(t.rlike("^[0-9]{4}([.]0)?$"), F.substring(t, 1, 4).cast("int"))


def month_from_name_year(name: Column | str, year: Column | str) -> Column:
    """Report month from a printed month name and year, null if either part fails."""
    return safe_month(year_from_text(year), month_number(name))


def month_from_parts(month_no: Column, year_no: Column) -> Column:
    """First day of the month from already parsed numbers (either may be null)."""
    return safe_month(year_no, month_no)


def month_from_file(path: Column | str) -> Column:
    """Month from a file name of the form <word>_<year>_<two-digit month>_<rest>."""
    found = F.regexp_extract(_col(path), "(?:^|/)[A-Za-z]+_((?!0000)[0-9]{4}_[0-9]{2})_[^/]*$", 1)
    return F.concat(F.translate(found, "_", "-"), F.lit("-01")).try_cast("date")


def file_word(path: Column | str) -> Column:
    """The leading word of a <word>_<year>_<month>_<rest> file name, else null."""
    pattern = "(?:^|/)([A-Za-z]+)_([0-9]{4})_([0-9]{2})_[^/]*$"
    return F.nullif(F.regexp_extract(_col(path), pattern, 1), F.lit(""))


def month_sequence(start: dt.date, end: dt.date) -> Column:
    """Array of first-of-month dates from start to end inclusive."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))


def in_span(month: Column | str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> Column:
    """Whether a month, given by its first day, lies in the span; false for null."""
    months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)]
    return F.coalesce(_col(month).isin([m for m in months if start <= m <= end]), F.lit(False))
