"""Fixed-length wall-clock time buckets with consecutive integer indices.

All arithmetic uses timezone-naive timestamps, so buckets are unaffected by the session time zone or daylight saving.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    pmod,
    unix_date,
)

MINUTES_PER_DAY = 24 * 60


def time_bucket_index(ts: Column, bucket_minutes: int) -> Column:
    """Return the bucket index of a ``timestamp_ntz``, counted from 1970-01-01 00:00."""
    epoch_minutes = (
        unix_date(ts.cast("date")).cast("bigint") * MINUTES_PER_DAY
        + hour(ts) * 60
        + minute(ts)
    )
    return floor(epoch_minutes / bucket_minutes)


def time_bucket_start(bucket_index: Column, bucket_minutes: int) -> Column:
    """Return the start of a bucket as a ``timestamp_ntz``."""
    epoch_minutes = bucket_index * bucket_minutes
    minute_of_day = pmod(epoch_minutes, lit(MINUTES_PER_DAY))
    epoch_days = ((epoch_minutes - minute_of_day) / MINUTES_PER_DAY).cast("int")
    return date_from_unix_date(epoch_days).cast("timestamp_ntz") + make_dt_interval(
        mins=minute_of_day.cast("int")
    )
