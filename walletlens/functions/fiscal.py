"""Fiscal calendar: the year starts in a configurable month (August by default)
and is named for the calendar year in which it ends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_month(d: Column, start_month: int = 8) -> Column:
    return (F.pmod(F.month(d) - F.lit(start_month), F.lit(12)) + F.lit(1)).cast("int")


def fiscal_year(d: Column, start_month: int = 8) -> Column:
    rolls_over = (F.month(d) >= F.lit(start_month)) & F.lit(start_month > 1)
    return (F.year(d) + rolls_over.cast("int")).cast("int")


def fiscal_quarter(month_of_fiscal_year: Column) -> Column:
    return F.floor((month_of_fiscal_year + F.lit(2)) / F.lit(3)).cast("int")
