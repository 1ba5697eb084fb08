"""Dump hours: file names, stage names and download addresses.

A dump file is named ``pageviews-YYYYMMDD-HH0000.gz`` after the UTC hour it
counts, and lives at ``{base}/YYYY/YYYY-MM/{file name}``.  All helpers work on
UTC wall-clock time whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DUMP_NAME_PATTERN = r"^pageviews-[0-9]{8}-[0-9]{2}0000\.gz\z"
CSV_NAME_PATTERN = r"^pageviews-[0-9]{8}-[0-9]{2}0000\.csv\z"
STAGE_NAME_PATTERN = r"^staging_symbols_[0-9]{4}_[0-9]{2}_[0-9]{2}_[0-9]{2}\.csv\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_hour(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The UTC timestamp of an hour, null when the parts name no real hour."""
    return F.try_make_timestamp(year, month, day, hour, F.lit(0), F.lit(0), F.lit("UTC"))


def hour_of_file(file_name: Column | str, pattern: str = DUMP_NAME_PATTERN) -> Column:
    """UTC hour encoded in a dump file name; null for any other name.

    Names have fixed positions, so one pattern test decides and the parts are plain substrings.
    """
    c = _c(file_name)

    def part(start: int, length: int) -> Column:
        return c.substr(start, length).try_cast("int")

    return F.when(c.rlike(pattern), utc_hour(part(11, 4), part(15, 2), part(17, 2), part(20, 2)))


def hour_of_stage_name(name: Column | str) -> Column:
    """UTC hour encoded in a stage file name; null for any other name."""
    c = _c(name)

    def part(start: int, length: int) -> Column:
        return c.substr(start, length).try_cast("int")

    return F.when(c.rlike(STAGE_NAME_PATTERN), utc_hour(part(17, 4), part(22, 2), part(25, 2), part(28, 2)))


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp as UTC wall-clock time (``timestamp_ntz``)."""
    seconds = (F.unix_micros(_c(ts).cast("timestamp")) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_format(ts: Column | str, fmt: str) -> Column:
    """Format a timestamp as UTC wall-clock text."""
    return F.date_format(utc_wall_clock(ts), fmt)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(ts))


def date_of_file(file_name: Column | str) -> Column:
    """UTC date of the hour in a dump file name; null for other names."""
    return utc_date(hour_of_file(file_name))


def dump_file_name(hour_ts: Column | str) -> Column:
    """``pageviews-YYYYMMDD-HH0000.gz`` for a UTC hour."""
    return F.concat(F.lit("pageviews-"), utc_format(hour_ts, "yyyyMMdd-HH"), F.lit("0000.gz"))


def stage_file_name(hour_ts: Column | str) -> Column:
    """``staging_symbols_YYYY_MM_DD_HH.csv`` for a UTC hour."""
    return F.concat(F.lit("staging_symbols_"), utc_format(hour_ts, "yyyy_MM_dd_HH"), F.lit(".csv"))


def dump_url(base_url: Column | str, hour_ts: Column | str) -> Column:
    """``{base}/YYYY/YYYY-MM/{file name}``; the base is used exactly as given."""
    return F.concat(_c(base_url), F.lit("/"), utc_format(hour_ts, "yyyy"), F.lit("/"),
                    utc_format(hour_ts, "yyyy-MM"), F.lit("/"), dump_file_name(hour_ts))
