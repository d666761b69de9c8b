"""Time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {DAY_MICROS})) DIV {DAY_MICROS}))"
    )


def classify_timing_error(
    event_time_col: str, arrival_time_col: str, max_delay_micros: int
) -> Column:
    """Classify a row as ``untimed``, ``early`` or ``late``. Return null if it arrived within the allowed delay."""
    delay = F.unix_micros(arrival_time_col) - F.unix_micros(event_time_col)
    return (
        F.when(delay.isNull(), "untimed")
        .when(delay < 0, "early")
        .when(delay > max_delay_micros, "late")
    )
