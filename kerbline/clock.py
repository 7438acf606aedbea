"""Timestamp and month helpers for job arguments. Naive datetimes are treated as UTC."""

from datetime import date, datetime, time, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(moment: datetime | str | None = None) -> datetime:
    """Convert a datetime or ISO 8601 string to a timezone-aware UTC datetime; None means now."""
    if moment is None:
        return datetime.now(timezone.utc)
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time(), timezone.utc)


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of a yyyy-MM month."""
    start = to_utc(datetime.strptime(month, "%Y-%m"))
    return start, (start + timedelta(days=31)).replace(day=1)


def month_range(first_month: str, last_month: str) -> list[str]:
    """Return every yyyy-MM month from `first_month` to `last_month`, inclusive."""
    months = []
    start = month_bounds(first_month)[0]
    stop = month_bounds(last_month)[1]
    while start < stop:
        months.append(f"{start:%Y-%m}")
        start = month_bounds(months[-1])[1]
    return months
