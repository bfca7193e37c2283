"""Date functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
