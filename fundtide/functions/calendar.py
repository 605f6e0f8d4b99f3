"""Month and business-day expressions. They use dates, so the session time zone has no effect."""


def month_start(date: str) -> str:
    """Truncate `date` to the first day of its month."""
    return f"trunc({date}, 'MM')"


def calendar_months_between(start_date: str, end_date: str) -> str:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return f"bigint(12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date}))"


def is_business_day(date: str) -> str:
    """Check whether `date` falls on Monday to Friday. Holidays are not excluded."""
    return f"weekday({date}) < 5"


def add_business_days(business_day: str, num_days: str) -> str:
    """Add `num_days` business days to a date that is itself a business day."""
    num_weekends = f"(weekday({business_day}) + {num_days}) DIV 5"
    return f"date_add({business_day}, int({num_days} + 2 * ({num_weekends})))"


def format_month(date: str) -> str:
    """Format `date` as yyyy-MM."""
    return f"substr(string({date}), 1, 7)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
