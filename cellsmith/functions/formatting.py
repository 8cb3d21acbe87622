"""Number formatting for single-value cards and summaries, as column
expressions. ``format_number`` rounds half to even on the binary value and
adds thousands commas, the same digits Python's format gives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN, NUMBER, PERCENT = "plain", "number", "percent"


def is_whole(v: Column) -> Column:
    return v == F.floor(v)


def _fixed(v: Column, decimals: int) -> Column:
    return F.format_number(v, decimals)


def _auto(v: Column) -> Column:
    """0 decimals for whole numbers, else 2, with thousands commas."""
    return F.when(is_whole(v), _fixed(v, 0)).otherwise(_fixed(v, 2))


def _no_commas(text: Column) -> Column:
    return F.regexp_replace(text, ",", "")


def format_value(value: Column, format_type: str = PLAIN, fixed_decimals: int | None = None,
                 numeric: bool = True) -> Column:
    """Format a KPI value as 'plain', 'number' (thousands commas) or
    'percent' (times 100, no commas, '%'). Without fixed decimals, whole
    numbers get none and others two. Null gives 'None'; text that is not a
    number passes through."""
    if format_type == NUMBER:
        v = value.try_cast("double") if not numeric else value.cast("double")
        text = _fixed(v, fixed_decimals) if fixed_decimals is not None else _auto(v)
    elif format_type == PERCENT:
        v = (value.try_cast("double") if not numeric else value.cast("double")) * 100
        text = F.concat(_no_commas(_fixed(v, fixed_decimals) if fixed_decimals is not None
                                   else _auto(v)), F.lit("%"))
    else:
        text = value.cast("string")
    passthrough = value.cast("string")
    return F.when(value.isNull(), F.lit("None")).otherwise(F.coalesce(text, passthrough))


def percent_text(part: Column, whole: Column) -> Column:
    """100 x part / whole with two decimals and '%', '0.00%' when whole is 0."""
    share = F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * 100, F.lit(0.0))
    return F.concat(_no_commas(F.format_number(share, 2)), F.lit("%"))


def change_text(change: Column, fixed_decimals: int | None = None,
                whole: Column | None = None) -> Column:
    """|change| x 100 with no decimals when whole, else one (or fixed), '%'.
    ``whole`` may give an exact wholeness test (e.g. from integer counts)."""
    pct = F.abs(change) * 100
    if fixed_decimals is not None:
        return F.concat(_no_commas(F.format_number(pct, fixed_decimals)), F.lit("%"))
    whole = is_whole(change * 100) if whole is None else whole
    return F.concat(_no_commas(F.when(whole, F.format_number(pct, 0))
                               .otherwise(F.format_number(pct, 1))), F.lit("%"))


def amount_text(value: Column, fixed_decimals: int | None = None) -> Column:
    """|value| with 0 decimals when whole, else 2 (or fixed), no commas."""
    a = F.abs(value)
    if fixed_decimals is not None:
        return _no_commas(F.format_number(a, fixed_decimals))
    return _no_commas(F.when(is_whole(a), F.format_number(a, 0)).otherwise(F.format_number(a, 2)))
