"""Parsers for source system date formats, and date arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from carehouse.functions.numbers import rounded_integer

# Day zero of spreadsheet serial numbers.
SERIAL_EPOCH = date(1899, 12, 30)

_ISO_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d"
_FIXED_WIDTH = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_DAY_MONTH_YEAR = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"


def iso_date(text: Column) -> Column:
    """Parse a string that is exactly a valid yyyy-MM-dd date."""
    return F.when(text.rlike(_ISO_DAY + r"\z"), text.try_cast("date"))


def leading_iso_date(text: Column) -> Column:
    """Trim a string and parse its leading yyyy-MM-dd date, ignoring anything after a space or a 'T'."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_ISO_DAY + r"(?:\z|[ T])"),
        F.substring(trimmed, 1, 10).try_cast("date"),
    )


def serial_date(text: Column) -> Column:
    """Convert a spreadsheet serial number, rounded to whole days, to a date in the years 1 to 9999."""
    days = rounded_integer(
        text, (date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days
    )
    return F.date_add(F.lit(SERIAL_EPOCH), days)


def spreadsheet_date(text: Column) -> Column:
    """Parse a spreadsheet cell that holds either day/month/year or a serial number."""
    trimmed = F.trim(text)
    # Fast path: nearly all cells are fixed-width, and parsing those with substring is three times as fast.
    iso_text = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return (
        F.when(text.rlike(_FIXED_WIDTH), iso_text.try_cast("date"))
        .when(
            trimmed.rlike(_DAY_MONTH_YEAR),
            F.regexp_replace(trimmed, _DAY_MONTH_YEAR, "$3-$2-$1").try_cast("date"),
        )
        .otherwise(serial_date(trimmed))
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count the days from `start` to `end`; negative when `end` is earlier."""
    return F.datediff(end, start).cast("bigint")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(day) - 1).cast("bigint")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day) - 1
