"""The calendar dimension."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_year


@dataclass(frozen=True)
class Calendar:
    """A range of ``days`` consecutive dates, keyed from 1. Transactions outside it are not loaded.

    Surrogate keys are computed from the date, so assigning them to facts requires no join.
    """

    first_day: date = date(2013, 1, 1)
    days: int = 6000

    @property
    def last_day(self) -> date:
        """The last date in the calendar."""
        return self.first_day + timedelta(days=self.days - 1)

    def covers(self, date_col: str) -> Column:
        """Return whether ``date_col`` is within the calendar range, or null for a null date."""
        return F.col(date_col).between(self.first_day, self.last_day)

    def key(self, date_col: str) -> Column:
        """Compute the ``calendarkey`` for ``date_col``."""
        return (F.datediff(date_col, F.lit(self.first_day)) + 1).cast("long")

    def date_of(self, calendar_key: Column) -> Column:
        """Convert ``calendar_key`` back to its date."""
        return F.date_add(F.lit(self.first_day), (calendar_key - 1).cast("int"))

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the calendar dimension, with one row per day."""
        keys_df = spark.range(1, self.days + 1, numPartitions=1).toDF("calendarkey")
        full_date = self.date_of(F.col("calendarkey"))
        return keys_df.withColumns(
            {
                "fulldate": full_date,
                "calendar_month": F.month(full_date),
                "calendar_year": F.year(full_date),
                "month_year": month_year(full_date),
            }
        )


CALENDAR = Calendar()
