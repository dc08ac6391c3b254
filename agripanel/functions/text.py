"""Text cleaning and number parsing for scraped cells, as native Column expressions.

Scraped tables keep numbers as text with thousands commas, blanks, placeholders
such as ``NA`` or ``-`` and free-text notes.  These helpers classify and parse
such cells without leaving the JVM, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a Java regex class:
# ASCII \s, NEL, no-break space, ogham space, the en/em space block, line and
# paragraph separators, narrow no-break space, medium math space, ideographic space.
WHITE_SPACE = "[\\s\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

# Texts that stand for a missing number in the scraped tables (compared in lower case).
PLACEHOLDERS = ["na", "-"]

# The same characters as a plain set, for the linear-time btrim.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

# A plain decimal number once thousands commas are removed.
DECIMAL_PATTERN = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (no-break spaces included)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_label(c: Column | str) -> Column:
    """Trim Unicode white space and collapse inner runs of it to one plain space."""
    return F.regexp_replace(trim_unicode(c), f"{WHITE_SPACE}+", " ")


def number_text(c: Column | str) -> Column:
    """The cell trimmed and stripped of thousands commas, ready for a numeric cast."""
    return F.regexp_replace(trim_unicode(c), ",", "")


def number_class(c: Column | str) -> Column:
    """Classify a scraped number cell: null, blank, placeholder, number or bad."""
    raw = _col(c)
    trimmed = trim_unicode(raw)
    stripped = F.regexp_replace(trimmed, ",", "")
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("blank"))
        .when(F.lower(trimmed).isin(PLACEHOLDERS), F.lit("placeholder"))
        .when(stripped.rlike(DECIMAL_PATTERN), F.lit("number"))
        .otherwise(F.lit("bad"))
    )


def parse_number(c: Column | str) -> Column:
    """Parse a scraped number cell as double; anything but a clean number gives null."""
    return number_from_text(number_text(c))


def number_from_text(stripped: Column) -> Column:
    """Double from an already trimmed, comma-free cell text; null unless it is a clean number."""
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))


def parse_decimal(c: Column | str, precision: int = 28, scale: int = 6) -> Column:
    """Parse a scraped number cell as an exact decimal, else null."""
    stripped = number_text(c)
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast(f"decimal({precision},{scale})"))


def is_footer(state: Column | str) -> Column:
    """Page footer rows carry 'Average' (any case) in the state column."""
    return F.coalesce(F.lower(clean_label(state)) == "average", F.lit(False))
