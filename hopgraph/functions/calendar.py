"""UTC hour and week truncation, using epoch arithmetic to ignore the session time zone."""

_HOUR = 3_600
_DAY = 24 * _HOUR
_WEEK = 7 * _DAY
_FIRST_MONDAY = 4 * _DAY


def utc_hour_sql(timestamp: str) -> str:
    """Return SQL that truncates ``timestamp`` to the start of its UTC hour."""
    return f"timestamp_seconds({_period_start_sql(timestamp, _HOUR, 0)})"


def utc_week_sql(timestamp: str) -> str:
    """Return SQL for the date of the Monday that starts the UTC week of ``timestamp``."""
    start = _period_start_sql(timestamp, _WEEK, _FIRST_MONDAY)
    return f"date_from_unix_date(CAST(({start}) div {_DAY} AS INT))"


def _period_start_sql(timestamp: str, period: int, origin: int) -> str:
    return f"unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}) - {origin}, {period})"
