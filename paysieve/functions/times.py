"""Date and time expressions. All operate on ``timestamp_ntz`` and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)? *\z"


def parse_timestamp(text_col: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date with an optional ``HH:mm:ss[.ffffff]`` time; return null for anything else."""
    return F.expr(
        f"IF({text_col} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text_col} AS timestamp_ntz), NULL)"
    )


def epoch_micros(ts_col: str) -> Column:
    """Return microseconds since the epoch in wall-clock time, so that every day is 24 hours long."""
    return F.expr(f"({ts_col} - {EPOCH}) DIV INTERVAL '0.000001' SECOND")


def hour_start(ts_col: str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which shifts timestamps that fall in a daylight saving gap."""
    return F.expr(
        f"CAST(to_date({ts_col}) AS timestamp_ntz) + make_dt_interval(0, hour({ts_col}))"
    )


def week_start(ts_col: str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.expr(f"date_sub(to_date({ts_col}), weekday({ts_col}))")


def is_weekend(ts_col: str) -> Column:
    """Return 1 on Saturday and Sunday, else 0. A null timestamp returns 0."""
    return F.expr(f"IF(weekday({ts_col}) >= 5, 1, 0)")


def is_night(ts_col: str) -> Column:
    """Return 1 from 00:00 until 06:00 (exclusive), else 0. A null timestamp returns 0."""
    return F.expr(f"IF(hour({ts_col}) <= 5, 1, 0)")


def calendar_parts(ts_col: str) -> dict[str, Column]:
    """Return the calendar feature columns, keyed by name. Weekdays are numbered from Monday = 0."""
    return {
        "tx_hour": F.expr(f"hour({ts_col})"),
        "tx_day": F.expr(f"day({ts_col})"),
        "tx_dayofweek": F.expr(f"weekday({ts_col})"),
        "is_weekend": is_weekend(ts_col),
        "is_night": is_night(ts_col),
    }
