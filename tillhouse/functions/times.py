"""Date and time expressions that do not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def days_before(date_col: Column | str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return F.datediff(F.lit(as_of), date_col)


def time_bucket_start(timestamp_col: Column, minutes: int) -> Column:
    """Round a ``timestamp_ntz`` down to the start of its time bucket. ``minutes`` must divide 60 evenly."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"slots of {minutes} minutes do not divide an hour")
    minute = F.minute(timestamp_col)
    since_midnight = F.make_dt_interval(
        hours=F.hour(timestamp_col), mins=minute - minute % minutes
    )
    return timestamp_col.cast("date").cast("timestamp_ntz") + since_midnight
