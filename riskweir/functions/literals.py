"""SQL builders that strictly parse a string expression. Invalid values become null.

Spark's built-in casts would also accept exponents, NaN, partial dates, and 1 or y for true.
"""

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(\.\d{1,6})?"
# Epoch seconds for the years 1 to 9999.
_EPOCH_RANGE = "BETWEEN -62135596800 AND 253402300799"


def boolean(text: str) -> str:
    """Return SQL to parse true or false, ignoring case."""
    return f"CASE WHEN {_full_match_sql(text, '(?i)(true|false)')} THEN try_cast({text} AS boolean) END"


def plain_number(text: str) -> str:
    """Return SQL to parse a decimal number such as -3200.50."""
    return f"CASE WHEN {_full_match_sql(text, r'-?\d+(\.\d+)?')} THEN try_cast({text} AS double) END"


def parse_number_sql(text: str) -> str:
    """Return SQL to parse a decimal number with optional space padding and thousands separators, such as 3,200.50."""
    is_valid = _full_match_sql(text, r" *-?(\d+|\d{1,3}(,\d{3})++)(\.\d+)? *")
    return f"CASE WHEN {is_valid} THEN try_cast(replace({text}, ',') AS double) END"


def plain_time(text: str) -> str:
    """Return SQL to parse a UTC timestamp such as 2025-01-31 09:30:00."""
    is_valid = _full_match_sql(text, _DATETIME_PATTERN.replace("[ T]", " "))
    return f"CASE WHEN {is_valid} THEN try_cast({text} || 'Z' AS timestamp) END"


def parse_iso_timestamp_sql(text: str) -> str:
    """Return SQL to parse an ISO timestamp: space or T, optional microseconds, optional Z or offset (default UTC)."""
    is_naive = _full_match_sql(text, _DATETIME_PATTERN + _FRACTION_PATTERN)
    has_offset = _full_match_sql(
        text, _DATETIME_PATTERN + _FRACTION_PATTERN + r"(Z|[+-]\d\d:\d\d)"
    )
    return f"try_cast(CASE WHEN {is_naive} THEN {text} || 'Z' WHEN {has_offset} THEN {text} END AS timestamp)"


def parse_epoch_seconds_sql(text: str) -> str:
    """Return SQL to parse integer Unix epoch seconds as a timestamp."""
    seconds = f"try_cast({text} AS bigint)"
    return f"CASE WHEN {_full_match_sql(text, r'-?\d+')} AND {seconds} {_EPOCH_RANGE} THEN timestamp_seconds({seconds}) END"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"
