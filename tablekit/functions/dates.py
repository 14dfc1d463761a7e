"""Dates written as text in more than one form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^(\d{4})-(\d{2})-(\d{2})"
US_DAY = r"^(\d{2})/(\d{2})/(\d{4})$"


def parse_day(text: Column) -> Column:
    """Date from ``YYYY-MM-DD...`` or ``MM/DD/YYYY`` text; NULL when neither form fits
    or the date does not exist."""
    iso = F.try_to_date(F.regexp_extract(text, ISO_DAY, 0), "yyyy-MM-dd")
    us = F.try_to_date(F.regexp_extract(text, US_DAY, 0), "MM/dd/yyyy")
    return F.when(text.rlike(ISO_DAY), iso).when(text.rlike(US_DAY), us)


def year_of(text: Column) -> Column:
    """The year of ``YYYY-MM-DD...`` or ``MM/DD/YYYY`` text; NULL when neither form fits."""
    iso, us = F.regexp_extract(text, ISO_DAY, 1), F.regexp_extract(text, US_DAY, 3)
    return F.when(iso != "", iso).when(us != "", us).cast("int")


def hour_of(text: Column) -> Column:
    """The whole number before ':' in ``H:MM`` text when it is an hour 0..23, else NULL."""
    h = (F.regexp_extract(text, r"^\s*([0-9]{1,2}):", 1)).try_cast("int")
    return F.when((h >= 0) & (h <= 23), h)
