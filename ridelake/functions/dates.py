"""Date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"


def parse_day(c: Column | str) -> Column:
    """Text to date when it is a real ``yyyy-MM-dd`` day, else null.

    The parser is strict: ``2024-02-30``, ``28/06/2024``, empty text and outer
    spaces all give null instead of failing the job.
    """
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, DAY_FORMAT)


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
