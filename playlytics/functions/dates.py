"""Date and time expressions for the exporter's month/day/year text.

The game's exporter writes dates as ``M/D/YY`` (``YY`` meaning ``20YY``) or
``M/D/YYYY`` and timestamps as the same date, one space and ``H:MM`` on a
24-hour clock, without a time zone.  Anything else (blank, ``NA``, ISO text,
impossible days or hours) parses to null.

Every expression here is zone-free: timestamps are built as
``TIMESTAMP_NTZ`` and labels are cut from their plain text, so results never depend on the session time
zone or on daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlytics.functions.text import as_column

# Accepted spellings of a date: month/day/year of two or four digits.
DATE_TEXT = r"^\d{1,2}/\d{1,2}/(?:\d{2}|\d{4})\z"
# A timestamp is an accepted date, one space, hour (1-2 digits) and two-digit minute.
TIMESTAMP_TEXT = r"^\d{1,2}/\d{1,2}/(?:\d{2}|\d{4}) \d{1,2}:\d{2}\z"

# English three-letter weekday names, Sunday first (Spark's dayofweek numbering).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _year_first(mdy: Column) -> Column:
    """``M/D/YY`` or ``M/D/YYYY`` as ``YYYY-M-D``, which a plain cast reads much faster than a date pattern."""
    year = F.substring_index(mdy, "/", -1)
    century = F.when(F.length(year) == 2, "20").otherwise("")
    day = F.substring_index(F.substring_index(mdy, "/", 2), "/", -1)
    return F.concat(century, year, F.lit("-"), F.substring_index(mdy, "/", 1), F.lit("-"), day)


def parse_mdy_date(col) -> Column:
    """Parse ``M/D/YY`` or ``M/D/YYYY`` text to a DATE; other text gives null."""
    c = as_column(col)
    return F.when(c.rlike(DATE_TEXT), _year_first(c)).try_cast("date")


def parse_mdy_timestamp(col) -> Column:
    """Parse ``M/D/YY H:MM`` (or a four-digit year) to TIMESTAMP_NTZ; else null."""
    c = as_column(col)
    text = F.concat(_year_first(F.substring_index(c, " ", 1)), F.lit(" "), F.substring_index(c, " ", -1))
    return F.when(c.rlike(TIMESTAMP_TEXT), text).try_cast("timestamp_ntz")


def two_digit(col) -> Column:
    """An integer field as zero-padded two-digit text; null stays null."""
    return F.lpad(as_column(col).cast("string"), 2, "0")


def time_of_day(ts) -> Column:
    """``HH:mm:ss`` text of a timestamp's wall-clock time."""
    return F.substring(as_column(ts).cast("string"), 12, 8)


def year_month(d) -> Column:
    """``yyyy-MM`` label of a date (calendar month key)."""
    return F.substring(as_column(d).cast("string"), 1, 7)


def month_index(label) -> Column:
    """Months since year 0 of a ``yyyy-MM`` label, for calendar-month offsets."""
    c = as_column(label)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")


def week_start(d) -> Column:
    """The Monday that starts the Monday-to-Sunday week holding a date."""
    c = as_column(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def weekday_label(d) -> Column:
    """English three-letter weekday name of a date (Sun ... Sat)."""
    c = as_column(d)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(c.isNotNull(), F.element_at(names, F.dayofweek(c)))
