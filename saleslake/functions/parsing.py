"""Strict text-to-type conversions and text shaping, as Spark column expressions.

Each helper returns a Column so it stays inside whole-stage code generation;
none of them runs Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, as $ would allow a line end after the value.
# yyyy-MM-dd with a two-digit month and day; a valid calendar day is checked separately.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An optional minus sign and digits.
PLAIN_INT_PATTERN = r"^-?[0-9]+\z"
# An optional minus sign, digits and at most one decimal point followed by digits.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# One address local@domain.tld: no spaces, commas, semicolons or second '@'.
EMAIL_PATTERN = r"^[^@\s;,]+@[^@\s;,]+\.[^@\s;,.]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """Parse yyyy-MM-dd text into a date; any other shape or an impossible day gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_plain_int(c) -> Column:
    return _col(c).rlike(PLAIN_INT_PATTERN)


def is_plain_number(c) -> Column:
    return _col(c).rlike(PLAIN_NUMBER_PATTERN)


def plain_int(c) -> Column:
    """Integer text within 32-bit range as int; '2.0', '1e2', words and overflow give NULL."""
    c = _col(c)
    return F.when(is_plain_int(c), c.try_cast("int"))


def plain_decimal(c, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text as decimal(p,s); '$1', '1,204.50', 'n/a' and overflow give NULL."""
    c = _col(c)
    return F.when(is_plain_number(c), c.try_cast(f"decimal({precision},{scale})"))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC when it names no zone ('2024-10-01 00:00:00')."""
    zoned = text.rstrip().endswith("Z") or bool(re.search(r"[+-]\d{2}:?\d{2}$", text.strip()[10:]))
    return F.lit(text if zoned else f"{text.strip()}+00:00").cast("timestamp")


def month_index(year, month) -> Column:
    """Months since year 0, so calendar-month arithmetic is integer arithmetic."""
    return _col(year) * 12 + _col(month) - 1


def html_escape(c) -> Column:
    """Escape & < > " ' for safe inclusion in HTML text."""
    c = _col(c)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def strip_code_fences(c) -> Column:
    """Remove surrounding ``` fences, trailing semicolons and spaces.

    A word after the opening fence is its language tag if it is `sql` or ends the line, but never
    the first word of the query itself.
    """
    c = F.trim(_col(c))
    c = F.regexp_replace(c, r"^\s*```((?i:sql)(?![A-Za-z0-9_])|(?!(?i:select|with)\b)[A-Za-z0-9_+-]+(?=[ \t]*\r?\n))?\s*", "")
    c = F.regexp_replace(c, r"\s*```\s*$", "")
    c = F.regexp_replace(c, r"[\s;]+$", "")
    return F.trim(c)


def valid_email(c) -> Column:
    """True when the trimmed text is exactly one address local@domain.tld."""
    return F.coalesce(F.trim(_col(c)).rlike(EMAIL_PATTERN), F.lit(False))
