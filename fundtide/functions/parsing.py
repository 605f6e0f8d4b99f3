"""Strict parsers for text in spreadsheets and exports. Invalid input yields null.

Spark's built-in casts are too lenient here (they accept `NaN`, `1d` or `2024-1`), so the text is
validated first. Parsing dominates job runtime, so the most common formats are tried first.
"""

from fundtide.functions.numbers import finite

# The code points with Unicode's White_Space property, as SQL escapes.
_WHITESPACE = (
    r"\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680"
    r"\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
    r"\u2028\u2029\u202F\u205F\u3000"
)

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _matches_fully(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def _first_and_last_in_range(text: str, low: str, high: str) -> str:
    """Check that the first and last bytes of `text` are in an ASCII range. Cheaper than a regex."""
    bounds = f"binary('{low}') AND binary('{high}')"
    return " AND ".join(
        f"substr(binary({text}), {pos}, 1) BETWEEN {bounds}" for pos in (1, -1)
    )


def _may_be_digits(text: str) -> str:
    """Build a cheap precheck: text that passes casts to an integer only if it is all digits."""
    return f"{_first_and_last_in_range(text, '0', '9')} AND NOT contains({text}, '.')"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return f"if({_first_and_last_in_range(text, '!', '~')}, {text}, btrim({text}, '{_WHITESPACE}'))"


def parse_number(text: str) -> str:
    """Parse a finite double. A comma is always a decimal separator, and spaces are ignored.

    `1 234,5` parses as 1234.5 and `1,234` as 1.234, while `1.234,5` and `5%` are invalid.
    """
    dot_decimal = f"replace({text}, ',', '.')"
    normalized = f"replace({dot_decimal}, ' ', '')"
    is_plain = _matches_fully(text, r"-?\d+(?:[.,]\d*|)")
    is_numeric = _matches_fully(normalized, _NUMBER_PATTERN)
    validated = f"CASE WHEN {is_plain} THEN {dot_decimal} WHEN {is_numeric} THEN {normalized} END"
    return finite(f"double({validated})")


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer in any notation: `7`, `007`, `7.0` or `0.7e1`, but not `7.5`.

    The value is never cast to double, so long ids lose no precision. A number is integral if and
    only if rounding it to an integer leaves its significant digits unchanged.
    """
    fast_path = f"if({_may_be_digits(text)}, try_cast({text} AS BIGINT), NULL)"
    is_numeric = _matches_fully(f"trim({text})", _NUMBER_PATTERN)
    significant_digits = f"btrim(regexp_replace({text}, '[eE].*|[^0-9]', ''), '0')"
    # Rounding a value such as 1e-999999999 would take minutes.
    has_extreme_exponent = rf"{text} RLIKE r'[eE][+-]?0*+\d{{4}}'"
    rounded = f"try_cast(try_cast(trim({text}) AS DECIMAL(20, 0)) AS BIGINT)"
    fallback = (
        f"CASE WHEN NOT {is_numeric} THEN NULL WHEN {significant_digits} = '' THEN 0 "
        f"WHEN {has_extreme_exponent} THEN NULL "
        f"WHEN btrim(string({rounded}), '-0') = {significant_digits} THEN {rounded} END"
    )
    return f"coalesce({fast_path}, {fallback})"


def parse_compact_date(text: str) -> str:
    """Parse a valid date written as exactly eight digits, `yyyyMMdd`."""
    digits = f"try_cast({text} AS INT)"
    year = f"{digits} DIV 10000"
    month = f"{digits} DIV 100 % 100"
    day = f"{digits} % 100"
    month_start = f"make_date({year}, {month}, 1)"
    # make_date raises on an invalid date, so validate the month first and then the day.
    is_valid_month = (
        f"octet_length({text}) = 8 AND {_may_be_digits(text)} "
        f"AND ({year} > 0) IS TRUE AND {month} BETWEEN 1 AND 12"
    )
    is_valid_day = f"{day} BETWEEN 1 AND day(last_day({month_start}))"
    return f"if({is_valid_month}, if({is_valid_day}, date_add({month_start}, {day} - 1), NULL), NULL)"


def parse_date(text: str) -> str:
    """Parse a valid date in `yyyyMMdd`, `yyyy-MM-dd` (with optional time) or `M/d/yyyy` format.

    Surrounding spaces and the time are ignored. Slash-separated dates are always month first.
    """
    trimmed = f"trim({text})"
    is_compact = _matches_fully(trimmed, _YEAR_PATTERN + r"\d{4}")
    is_iso = _matches_fully(
        trimmed, _YEAR_PATTERN + rf"-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?"
    )
    is_month_first = _matches_fully(trimmed, r"\d\d?/\d\d?/" + _YEAR_PATTERN)
    compact_as_iso = f"concat_ws('-', substr({trimmed}, 1, 4), substr({trimmed}, 5, 2), substr({trimmed}, 7, 2))"
    month_and_day = f"replace(substring_index({trimmed}, '/', 2), '/', '-')"
    return (
        f"try_cast(CASE WHEN {is_compact} THEN {compact_as_iso} "
        f"WHEN {is_iso} THEN substr({trimmed}, 1, 10) "
        f"WHEN {is_month_first} THEN concat(substr({trimmed}, -4), '-', {month_and_day}) END AS DATE)"
    )
