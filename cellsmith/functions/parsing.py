"""Lenient parsing of text cells as column expressions.

Uploaded sheets and staged frames hold every value as text. These helpers turn
text into numbers, booleans and times without raising (ANSI mode stays on), so
one bad cell becomes null instead of failing a job. Everything here is a
built-in Spark expression; nothing runs in Python per row.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# --- numbers ---------------------------------------------------------------

# A decimal number as a Python float literal: optional surrounding white
# space, sign, digits with optional fraction or a fraction alone, optional
# exponent; or nan / inf / infinity in any case.
NUMBER_TEXT_RE = (r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
                  r"|(?i:nan|inf|infinity))\s*$")

# A strict number cell: optional sign, digits, optional fraction and optional
# exponent; no spaces, separators or words.
STRICT_NUMBER_RE = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"

# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL_RE = r"^[+-]?\d+(\.\d+)?\z"

_PY_NUMBER = re.compile(NUMBER_TEXT_RE.replace("(?i:", "(?:"), re.IGNORECASE)


def parse_number_literal(value) -> float | None:
    """Parse a filter or brush value given as text (or a number) on the
    driver; None when it is not a decimal number."""
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    text = str(value)
    if not _PY_NUMBER.match(text):
        return None
    return float(text.strip())


def is_number_text(c: Column) -> Column:
    """True when the text is a decimal number (see NUMBER_TEXT_RE)."""
    return c.rlike(NUMBER_TEXT_RE)


def lenient_double(c: Column) -> Column:
    """Text to double when it is a strict number cell, else null."""
    return F.when(c.rlike(STRICT_NUMBER_RE), c.try_cast("double"))


def decimal_half_up(c: Column, precision: int, scale: int) -> Column:
    """Text to decimal(precision, scale), rounding half away from zero; a
    value that is not a number, or does not fit, becomes null."""
    wide = F.when(c.rlike(NUMBER_TEXT_RE) & ~F.lower(c).rlike("nan|inf"),
                  F.trim(c).try_cast("decimal(38,12)"))
    rounded = F.round(wide, scale)
    return rounded.try_cast(f"decimal({precision},{scale})")


# --- booleans --------------------------------------------------------------

# Words read as true and as false, compared trimmed and lower-cased.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def is_true_word(value) -> bool:
    """Whether a filter value means true (any other word means false)."""
    return str(value).strip().lower() in TRUE_WORDS if value is not None else False


def lenient_boolean(c: Column) -> Column:
    """Text to boolean by the true and false word lists, else null."""
    word = F.lower(F.trim(c.cast("string")))
    return (F.when(word.isin(*TRUE_WORDS), F.lit(True))
            .when(word.isin(*FALSE_WORDS), F.lit(False)))


# --- dates -----------------------------------------------------------------

# Full and abbreviated English month names, January first.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug",
                       "sep", "oct", "nov", "dec")

# Pieces of the date layouts, with the widths a Python strptime accepts.
_Y = r"(\d{4})"
_M = r"(1[0-2]|0[1-9]|[1-9])"
_D = r"(3[01]|[12]\d|0[1-9]|[1-9]| [1-9])"
_HMS = r"(2[0-3]|[01]\d|\d):([0-5]\d|\d):([0-5]\d|\d)"
_FRAC = r"(\d{1,6})"
_ZONE = r"([+-]\d\d:?[0-5]\d(:?[0-5]\d(\.\d{1,6})?)?|Z)"
_MONTH = "(" + "|".join(MONTH_NAMES) + ")"
_MON = "(" + "|".join(MONTH_ABBREVIATIONS) + ")"
_SP = r"\s+"

# The twelve text layouts read as dates, in the order they are tried, as
# (strptime form, regex, group index of year, month, day, month-is-a-name).
DATE_LAYOUTS = (
    ("%Y-%m-%d", f"{_Y}-{_M}-{_D}", (1, 2, 3)),
    ("%Y-%m-%dT%H:%M:%S.%f%z", f"{_Y}-{_M}-{_D}T{_HMS}\\.{_FRAC}{_ZONE}", (1, 2, 3)),
    ("%m/%d/%Y", f"{_M}/{_D}/{_Y}", (3, 1, 2)),
    ("%d/%m/%Y", f"{_D}/{_M}/{_Y}", (3, 2, 1)),
    ("%Y/%m/%d", f"{_Y}/{_M}/{_D}", (1, 2, 3)),
    ("%B %d, %Y", f"{_MONTH}{_SP}{_D},{_SP}{_Y}", (3, 1, 2)),
    ("%d %b %Y", f"{_D}{_SP}{_MON}{_SP}{_Y}", (3, 2, 1)),
    ("%Y-%m-%d %H:%M:%S", f"{_Y}-{_M}-{_D}{_SP}{_HMS}", (1, 2, 3)),
    ("%Y-%m-%d %H:%M:%S.%f", f"{_Y}-{_M}-{_D}{_SP}{_HMS}\\.{_FRAC}", (1, 2, 3)),
    ("%Y/%m/%d %H:%M:%S", f"{_Y}/{_M}/{_D}{_SP}{_HMS}", (1, 2, 3)),
    ("%m/%d/%Y %H:%M:%S", f"{_M}/{_D}/{_Y}{_SP}{_HMS}", (3, 1, 2)),
    ("%d/%m/%Y %H:%M:%S", f"{_D}/{_M}/{_Y}{_SP}{_HMS}", (3, 2, 1)),
)


def _month_number(text: Column) -> Column:
    lowered = F.lower(text)
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    abbreviations = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    by_name = F.array_position(names, lowered)
    by_abbreviation = F.array_position(abbreviations, lowered)
    return F.when(by_name > 0, by_name).when(by_abbreviation > 0, by_abbreviation) \
        .otherwise(F.trim(text).try_cast("int"))


def _layout_date(c: Column, regex: str, groups: tuple[int, int, int]) -> Column:
    """The calendar date a text holds in one layout, null when it does not
    match or names a day that does not exist."""
    pattern = f"(?i)^{regex}\\z"
    y, m, d = (F.regexp_extract(c, pattern, g) for g in groups)
    named = _MONTH in regex or _MON in regex
    month = _month_number(m) if named else m.cast("int")
    normalized = F.concat_ws("-", y, month.cast("string"), F.trim(d))
    return F.when(c.rlike(pattern), F.try_to_date(normalized, "yyyy-M-d"))


# Every layout begins with four digits and a separator, a one- or two-digit
# number and a separator, or a month name; other text skips the layouts.
_DATE_START = r"(?i)^(\d{4}[-/]|\s?\d{1,2}[/ ]|[a-z]{3,9}\s)"


def layout_date(c: Column) -> Column:
    """The calendar date of a text in the first matching layout, else null."""
    layouts = F.coalesce(*[_layout_date(c, regex, groups) for _, regex, groups in DATE_LAYOUTS])
    return F.when(c.rlike(_DATE_START), layouts)


def is_date_text(c: Column) -> Column:
    """True when the text is a real date in one of the twelve layouts."""
    return layout_date(c).isNotNull()


def _raw(pattern: str) -> str:
    if "'" in pattern:
        raise ValueError("pattern must not contain a quote")
    return f"r'{pattern}'"


def layout_date_sql(column_sql: str) -> str:
    """SQL text of :func:`layout_date` for a column reference. Building one
    SQL expression per column keeps plan construction cheap when many text
    columns are profiled at once."""
    branches = []
    for _, regex, (gy, gm, gd) in DATE_LAYOUTS:
        pat = _raw(f"(?i)^{regex}\\z")

        def ext(g: int, pat: str = pat) -> str:
            return f"regexp_extract({column_sql}, {pat}, {g})"

        if _MONTH in regex or _MON in regex:
            names = MONTH_NAMES if _MONTH in regex else MONTH_ABBREVIATIONS
            listed = ", ".join(f"'{n}'" for n in names)
            month = f"array_position(array({listed}), lower({ext(gm)}))"
        else:
            month = f"CAST({ext(gm)} AS INT)"
        day = f"concat_ws('-', {ext(gy)}, CAST({month} AS STRING), trim({ext(gd)}))"
        branches.append(f"CASE WHEN {column_sql} RLIKE {pat} THEN try_to_date({day}, 'yyyy-M-d') END")
    return (f"CASE WHEN {column_sql} RLIKE {_raw(_DATE_START)} "
            f"THEN coalesce({', '.join(branches)}) END")


def number_text_sql(column_sql: str) -> str:
    """SQL text of :func:`is_number_text` for a column reference."""
    return f"({column_sql} RLIKE {_raw(NUMBER_TEXT_RE)})"


# Value beginnings that mark a text column as holding dates for filtering:
# 2026-03-15..., 3/15/2026..., 15-03-2026..., 'March 15, 2026' or 'Mar 15 2026'.
DATE_PREFIX_PATTERNS = (
    r"^\d{4}-\d{2}-\d{2}",
    r"^\d{1,2}/\d{1,2}/\d{4}",
    r"^\d{1,2}-\d{1,2}-\d{4}",
    r"^[A-Za-z]{3,9} \d{1,2},? \d{4}",
)


def looks_like_date(c: Column) -> Column:
    """True when a value begins like a date (see DATE_PREFIX_PATTERNS)."""
    return _any(*[c.rlike(p) for p in DATE_PREFIX_PATTERNS])


def _any(*conds: Column) -> Column:
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


# ISO-8601 date-time: T or space between date and time, optional fraction,
# optional offset (Z, +HH, +HHMM, +HH:MM); no offset means UTC.
ISO_DATETIME_RE = (r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?"
                   r"(Z|z|[+-]\d{2}(:?\d{2})?)?\z")


def iso_timestamp(c: Column) -> Column:
    """Text in ISO-8601 date-time form to a timestamp (UTC when no offset is
    given); anything else null."""
    text = c
    day = F.regexp_extract(text, ISO_DATETIME_RE, 1)
    clock = F.regexp_extract(text, ISO_DATETIME_RE, 2)
    frac = F.regexp_extract(text, ISO_DATETIME_RE, 3)
    zone = F.regexp_extract(text, ISO_DATETIME_RE, 4)
    micros = F.rpad(F.substring(F.concat(F.regexp_replace(frac, r"\.", ""), F.lit("000000")), 1, 6), 6, "0")
    hh = F.substring(zone, 2, 2)
    mm = F.when(F.length(F.regexp_replace(zone, ":", "")) >= 5,
                F.substring(F.regexp_replace(zone, ":", ""), 4, 2)).otherwise(F.lit("00"))
    offset = (F.when((zone == "") | (F.upper(zone) == "Z"), F.lit("+00:00"))
              .otherwise(F.concat(F.substring(zone, 1, 1), hh, F.lit(":"), mm)))
    normalized = F.concat(day, F.lit(" "), clock, F.lit("."), micros, offset)
    return F.when(text.rlike(ISO_DATETIME_RE),
                  F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))


# --- scalar values given in specs -------------------------------------------

_SPEC_DATE_FORMATS = ("%Y-%m-%d", "%m/%d/%Y")


def parse_spec_date(value) -> date | None:
    """A filter's date value (YYYY-MM-DD or MM/DD/YYYY) as a date, else None."""
    if value is None:
        return None
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).date() if value.tzinfo else value.date()
    if isinstance(value, date):
        return value
    text = str(value).strip()
    for fmt in _SPEC_DATE_FORMATS:
        try:
            return datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    return None


def parse_bound_instant(value) -> datetime | None:
    """A brush bound as a UTC instant: epoch milliseconds when a number above
    10^12, else date or date-time text."""
    if value is None:
        return None
    number = parse_number_literal(value) if not isinstance(value, (date, datetime)) else None
    if number is not None and abs(number) > 1e12:
        return datetime.fromtimestamp(number / 1000.0, tz=timezone.utc)
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = str(value).strip()
    try:
        parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    except ValueError:
        pass
    only_date = parse_spec_date(text)
    if only_date is None:
        return None
    return datetime(only_date.year, only_date.month, only_date.day, tzinfo=timezone.utc)
