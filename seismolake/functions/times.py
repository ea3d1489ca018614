"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
HOUR_US = 1_000 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def to_instant(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return F.when(epoch_ms.between(*TIMESTAMP_RANGE_MS), F.timestamp_millis(epoch_ms))


def utc_day(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def period_start(timestamp: Column, period_ms: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    epoch_ms = F.unix_millis(timestamp)
    return F.timestamp_millis(epoch_ms - F.pmod(epoch_ms, F.lit(period_ms)))


def hour_partition_path(timestamp: Column) -> Column:
    """Return the lake partition path for an arrival time: its UTC hour as yyyy/MM/dd/HH."""
    epoch_ms = F.unix_millis(timestamp)
    date_path = F.translate(utc_day(epoch_ms).cast("string"), "-", "/")
    return F.concat(date_path, F.lit("/"), _format_time_part(epoch_ms, HOUR_MS, 24))


def iso_seconds(timestamp: Column) -> Column:
    """Format a timestamp in UTC as yyyy-MM-ddTHH:mm:ss, truncating fractional seconds."""
    epoch_ms = F.unix_millis(timestamp)
    time_of_day = F.concat_ws(
        ":",
        _format_time_part(epoch_ms, HOUR_MS, 24),
        _format_time_part(epoch_ms, MINUTE_MS, 60),
        _format_time_part(epoch_ms, SECOND_MS, 60),
    )
    return F.concat(utc_day(epoch_ms).cast("string"), F.lit("T"), time_of_day)


def _format_time_part(epoch_ms: Column, unit_ms: int, modulus: int) -> Column:
    return F.lpad(
        F.pmod(floor_div(epoch_ms, unit_ms), F.lit(modulus)).cast("string"), 2, "0"
    )
