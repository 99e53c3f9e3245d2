"""Date and time arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_hour(column: str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return F.unix_date(F.col(column).cast("date")).cast("bigint") * 24 + F.hour(column)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.expr(EPOCH_SQL) + F.expr("INTERVAL 1 HOUR") * epoch_hour


def to_local_date(column: str, time_zone: str) -> Column:
    """Convert a UTC timestamp to the local date in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), F.col(column)).cast(
        "date"
    )
