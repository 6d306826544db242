"""Date, period and file-name expressions.

All of them work on TIMESTAMP_NTZ / DATE columns without consulting the
session time zone, so results do not depend on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    if isinstance(col, Column):
        return col
    return F.col(col) if isinstance(col, str) else F.lit(col)


def truncate_to_day(ts) -> Column:
    """Midnight of a timestamp, still a TIMESTAMP_NTZ."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp (fraction dropped)."""
    ts = _c(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def duration_hours(start, end) -> Column:
    """(whole epoch seconds of end - whole epoch seconds of start) / 3600."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def duration_minutes(start, end) -> Column:
    """Exact difference in minutes, fractions of a second kept."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def month_label(ts) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    return F.substring(_c(ts).cast("string"), 1, 7)


def file_month(source_file) -> Column:
    """The 'YYYY-MM' a landed trip file covers, e.g. green_tripdata_2019-03.csv.gz."""
    return F.regexp_extract(_c(source_file), r"(\d{4}-\d{2})", 1)


def service_of(source_file) -> Column:
    """Colour of a street-cab file: the text before the first underscore."""
    return F.substring_index(_c(source_file), "_", 1)


def date_from_file_name(source_file) -> Column:
    """The YYYYMMDD that ends a housing file name (before '.csv'), as a DATE."""
    digits = F.regexp_extract(_c(source_file), r"(\d{8})\.csv$", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def level_from_file_name(source_file) -> Column:
    """Geographic level of a housing file: the text before 'WideRealEstate'."""
    name = F.regexp_extract(_c(source_file), r"([^/]*)$", 1)
    return F.regexp_extract(name, r"^(.*)WideRealEstate", 1)


def quarter_end(year, month) -> Column:
    """Last day of the given month (quarter ends are months 3, 6, 9 and 12)."""
    return F.last_day(F.make_date(_c(year), _c(month), F.lit(1)))


def period_key(year, month) -> Column:
    """Quarter-end label 'YYYYMMDD' used in housing file names."""
    return F.replace(quarter_end(year, month).cast("string"), F.lit("-"), F.lit(""))
