"""Date and time parsing for the source feeds. No expression here depends on the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    octet_length,
    regexp_replace,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from emberline.functions.values import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# MM/dd/yyyy or MM-dd-yyyy, the two formats of user-supplied report dates.
MONTH_FIRST = r"([0-9]{2})([/-])([0-9]{2})\2([0-9]{4})"


def valid_date(col: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats and nonexistent dates.

    Of the formats a cast accepts, only this one has ten bytes, dashes at positions 5 and 8 and a trailing
    digit. Checking this is several times faster than using a date pattern or a regular expression.
    """
    col = as_column(col)
    is_iso_format = (
        (octet_length(col) == 10)
        & (substring(col, 5, 1) == "-")
        & (substring(col, 8, 1) == "-")
        & substring(col, 10, 1).between("0", "9")
    )
    return when(is_iso_format, col.try_cast("date"))


def lenient_date(col: ColumnOrName) -> Column:
    """The day as a SQL cast reads it, so ``2016-1-5`` and ``2016-01-05T12:00`` count too."""
    return as_column(col).try_cast("date")


def month_first_date(col: ColumnOrName) -> Column:
    """Parse a zero-padded ``MM/dd/yyyy`` or ``MM-dd-yyyy`` date, returning null if it is invalid."""
    pattern = rf"\A{MONTH_FIRST}\z"
    return when(
        as_column(col).rlike(pattern),
        regexp_replace(col, pattern, "$4-$1-$3").try_cast("date"),
    )


def minute_of_day(col: ColumnOrName) -> Column:
    """Convert an ``HHMM`` time (leading zeros optional) to minutes since midnight, or null if it is invalid."""
    hhmm = when(as_column(col).rlike(r"\A[0-9]{1,4}\z"), as_column(col).try_cast("int"))
    return when((hhmm < 2400) & (hhmm % 100 < 60), floor(hhmm / 100) * 60 + hhmm % 100)


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(date_col).cast("string"), 1, 7)


def utc_date(timestamp_col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_instant(date_col: ColumnOrName, minutes: Column | int = 0) -> Column:
    """Return the timestamp of midnight UTC on the given date, offset by ``minutes``."""
    return timestamp_seconds(
        unix_date(date_col).cast("bigint") * SECONDS_PER_DAY + minutes * 60
    )


def parse_month_first(text: str | None) -> date:
    """Parse a month-first date argument, raising ``ValueError`` where Spark would silently return null."""
    match = re.fullmatch(MONTH_FIRST, text or "")
    if match is None:
        raise ValueError(f"{text!r} is not a date written MM/dd/yyyy or MM-dd-yyyy")
    try:
        return date(int(match[4]), int(match[1]), int(match[3]))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real day") from error


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> DateRange:
        """Parse a range from two month-first date strings."""
        return cls(parse_month_first(start), parse_month_first(end))

    @classmethod
    def of_years(cls, start_year: int, end_year: int) -> DateRange:
        return cls(date(start_year, 1, 1), date(end_year, 12, 31))

    def holds(self, col: ColumnOrName) -> Column:
        """Return a predicate that checks whether a date string is valid and within the range.

        Valid date strings sort chronologically, and comparing the raw string allows predicate pushdown to
        the Parquet scan, which then skips row groups outside the range.
        """
        return (
            as_column(col).between(self.start.isoformat(), self.end.isoformat())
            & valid_date(col).isNotNull()
        )
