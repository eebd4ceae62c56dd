"""Date and time parts of timezone-naive (`timestamp_ntz`) timestamps.

`date_format` and `date_trunc` are deliberately avoided: both convert a naive timestamp through the
session time zone, which shifts times that fall into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.literals import nested_literal

# English month names, January first, and day names, Monday first.
MONTH_NAMES = (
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
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def month_name(month_no: Column) -> Column:
    """Return the full English name of month 1 to 12."""
    return F.get(nested_literal(MONTH_NAMES, "array<string>"), month_no - 1)


def day_name(day_of_week: Column) -> Column:
    """Return the full English name of weekday 0 (Monday) to 6 (Sunday)."""
    return F.get(nested_literal(DAY_NAMES, "array<string>"), day_of_week)


def time_of_day(timestamp: Column) -> Column:
    """Format the time as `HH:mm:ss`, or as `HH:mm:ss.SSSSSS` if it has fractional seconds."""
    zero_padded = nested_literal(
        [f"{number:02}" for number in range(60)], "array<string>"
    )
    hms = F.concat_ws(
        ":",
        *[F.get(zero_padded, part(timestamp)) for part in (F.hour, F.minute, F.second)],
    )
    # Formatting the full timestamp is three times as expensive, so only do it for the rare fractional seconds.
    hms_micros = F.rpad(
        F.substring_index(timestamp.cast("string"), " ", -1),
        len("HH:mm:ss.SSSSSS"),
        "0",
    )
    return F.when(
        F.extract(F.lit("second"), timestamp) == F.second(timestamp), hms
    ).otherwise(hms_micros)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to its wall-clock hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the calendar columns of an invoice line, keyed by name. All are null for a null timestamp."""
    day = timestamp.cast("date")
    return {
        "invoice_day": day,
        "time_of_day": time_of_day(timestamp),
        "year_no": F.year(day),
        "month_no": F.month(day),
        "month_name": month_name(F.month(day)),
        "day_of_month": F.dayofmonth(day),
        "day_name": day_name(F.weekday(day)),
        "day_of_week": F.weekday(day),
        "iso_week": F.weekofyear(day),
        "hour_of_day": F.hour(timestamp),
    }
