"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(d) + F.lit(1)


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(d) >= F.lit(5)


def calendar_columns(d: Column) -> list[Column]:
    """The calendar attributes of the date dimension, in table order."""
    return [
        d.alias("full_dt"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        iso_weekday(d).alias("dayofweek"),
        F.dayofmonth(d).alias("dayofmonth"),
        F.dayofyear(d).alias("dayofyear"),
        F.dayname(d).alias("dayofweekname"),
        is_weekend(d).alias("isweekend"),
    ]
