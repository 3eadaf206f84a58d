"""Expressions for periods: months formatted as ``YYYY-MM`` strings, which sort chronologically."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    floor,
    format_string,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    substring,
    translate,
    when,
)

# A user-supplied period; the month's leading zero is optional.
INPUT_PERIOD_PATTERN = r"([0-9]{4})-(0?[1-9]|1[0-2])"

# Portuguese month names without accents. Each is abbreviated to its first three letters.
_MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "marco",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)
_ABBREVIATIONS = [name[:3] for name in _MONTH_NAMES]
_YEAR_PATTERN = r"(20[0-9]{2})"
_MONTH_PATTERN = r"(0[1-9]|1[0-2])"
_NAMED_MONTH_PATTERN = (
    rf"(?<!\p{{L}})({'|'.join([*_MONTH_NAMES, *_ABBREVIATIONS])})"
    rf"[\s./_-]*(?:de\s+)?{_YEAR_PATTERN}(?![0-9])"
)


def normalize_period(typed: Column) -> Column:
    """Zero-pad the month, e.g. ``2024-6`` to ``2024-06``; null if the period is invalid."""
    padded = concat(substring(typed, 1, 5), lpad(substring(typed, 6, 2), 2, "0"))
    return when(typed.rlike(rf"\A{INPUT_PERIOD_PATTERN}\z"), padded)


def month_index(period: Column | str) -> Column:
    """Convert a period to months since January of year 0, for calendar month arithmetic."""
    year = substring(period, 1, 4)
    month = substring(period, 6, 2)
    return year.try_cast("int") * 12 + month.try_cast("int") - 1


def index_period(index: Column) -> Column:
    """Convert a month index back to a period; the inverse of :func:`month_index`."""
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def stamped_period(file_name: Column | str) -> Column:
    """Parse the first run of exactly six digits as YYYYMM, falling back to MMYYYY."""
    digits = regexp_extract(file_name, r"(?<![0-9])[0-9]{6}(?![0-9])", 0)
    return coalesce(
        _parse_numeric_period(digits, _YEAR_PATTERN + _MONTH_PATTERN, "$1-$2"),
        _parse_numeric_period(digits, _MONTH_PATTERN + _YEAR_PATTERN, "$2-$1"),
    )


def named_period(name: Column | str) -> Column:
    """Extract the period from a free-text name; null if none is found.

    Supports ``Abril 2026``, ``edição março de 2025``, ``JUL-2025``, ``junho/2023``,
    ``06/2024`` and ``2024-06``, case-insensitively and with composed or decomposed accents.
    """
    normalized = translate(regexp_replace(lower(name), r"\p{M}", ""), "ç", "c")
    month_abbr = substring(regexp_extract(normalized, _NAMED_MONTH_PATTERN, 1), 1, 3)
    month_no = array_position(split(lit(" ".join(_ABBREVIATIONS)), " "), month_abbr)
    period = format_string(
        "%s-%02d", regexp_extract(normalized, _NAMED_MONTH_PATTERN, 2), month_no
    )
    return coalesce(
        when(month_no > 0, period),
        _parse_numeric_period(
            normalized, f"{_YEAR_PATTERN}[./_-]{_MONTH_PATTERN}", "$1-$2"
        ),
        _parse_numeric_period(
            normalized, f"{_MONTH_PATTERN}[./_-]{_YEAR_PATTERN}", "$2-$1"
        ),
    )


def _parse_numeric_period(text: Column, pattern: str, replacement: str) -> Column:
    matched_text = regexp_substr(text, lit(f"(?<![0-9]){pattern}(?![0-9])"))
    return regexp_replace(matched_text, pattern, replacement)
