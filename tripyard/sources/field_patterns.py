"""Regular expressions for validating CSV fields by type.

The patterns also enforce numeric ranges and valid calendar dates, so a whole line can be
validated in a single match, without splitting or casting.
"""

from __future__ import annotations


def _bounded_digits_pattern(max_value: int) -> str:
    """Build a regex for unsigned integers up to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = rf"\d{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


_NON_LEAP_DAY = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"

DECIMAL = r"-?(?:\d++\.?+\d*+|\.\d++)"
INT32 = rf"(?:(?:{_bounded_digits_pattern(2**31 - 1)}|-{_bounded_digits_pattern(2**31)})(?:\.0*+)?|-?\.0++)"
PLAIN_INTEGER = r"-?\d{1,18}"
TIMESTAMP = rf"(?:(?!0000)\d{{4}}-(?:{_NON_LEAP_DAY})|{_LEAP_DAY}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
ANY_TEXT = r"[^,]++"
QUOTED_TEXT = r'"(?:[^"]++|"")*+"'

# The pattern that a non-empty field must match, by declared type.
TYPE_PATTERNS = {
    "bigint": INT32,
    "double": DECIMAL,
    "timestamp_ntz": TIMESTAMP,
    "string": ANY_TEXT,
}


def build_field_pattern(sql_type: str, may_be_quoted: bool) -> str:
    """Build a regex matching a whole field that is either empty or a valid ``sql_type`` value.

    The pattern is an atomic group, so an invalid field never causes backtracking into earlier ones.
    """
    pattern = f"{TYPE_PATTERNS[sql_type]}|"
    if may_be_quoted:
        quoted = QUOTED_TEXT if sql_type == "string" else f'"(?:{pattern})"'
        pattern = f'{quoted}|(?!")(?:{pattern})'
    return f"(?>(?:{pattern})(?![^,]))"


def matches(expr: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether ``expr`` fully matches ``pattern``."""
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"
