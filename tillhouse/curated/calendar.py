"""The date dimension and the date range covered by reports."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SATURDAY = 5


@dataclass(frozen=True)
class Calendar:
    """A range of ``days`` consecutive dates from ``start``. Out-of-range sale dates indicate clock errors."""

    start: date = date(2020, 1, 1)
    days: int = 3650

    @property
    def end(self) -> date:
        return self.start + timedelta(self.days - 1)

    def covers(self, date_column: str) -> Column:
        """Return a range filter equivalent to an inner join to the date dimension, allowing predicate pushdown."""
        return F.col(date_column).between(F.lit(self.start), F.lit(self.end))

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day, with ISO weeks and three-letter English day and month names."""
        day = F.date_add(F.lit(self.start), F.col("id").cast("int"))
        return spark.range(self.days, numPartitions=1).select(
            day.alias("date_id"),
            F.dayofmonth(day).alias("day"),
            F.month(day).alias("month"),
            F.year(day).alias("year"),
            F.quarter(day).alias("quarter"),
            F.weekofyear(day).alias("week"),
            F.dayname(day).alias("day_name"),
            F.monthname(day).alias("month_name"),
            (F.weekday(day) >= _SATURDAY).alias("is_weekend"),
        )


CALENDAR = Calendar()
