"""Report dates stored as text: ``yyyyMMdd`` (format 102) or ``yyyyMM`` (format 610)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.util import as_col

FULL_DATE_PATTERN = r"^[0-9]{8}$"
MONTH_DATE_PATTERN = r"^[0-9]{6}$"


def parse_report_date(c) -> Column:
    """Parse a report date text into a date, or null; never raises.

    Exactly eight digits forming a valid ``yyyyMMdd`` date give that date;
    otherwise exactly six digits forming a valid ``yyyyMM`` give the month's
    first day. Bare years, impossible dates (20200230, 201913), dashes,
    padding and empty text give null. The digit guards keep the result
    independent of the parser's leniency and of the session's ANSI setting.
    """
    c = as_col(c)
    full = F.when(c.rlike(FULL_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))
    month = F.when(c.rlike(MONTH_DATE_PATTERN), F.try_to_date(c, "yyyyMM"))
    return F.coalesce(full, month)


def full_date(c) -> Column:
    """The day that a ``yyyyMMdd`` text names, or null; months alone and impossible dates give null."""
    c = as_col(c)
    return F.when(c.rlike(FULL_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def date_outcome(c) -> Column:
    """Classify a date text as ``full``, ``month``, ``missing`` or ``invalid``."""
    c = as_col(c)
    full = F.when(c.rlike(FULL_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))
    month = F.when(c.rlike(MONTH_DATE_PATTERN), F.try_to_date(c, "yyyyMM"))
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(full.isNotNull(), F.lit("full"))
        .when(month.isNotNull(), F.lit("month"))
        .otherwise(F.lit("invalid"))
    )
