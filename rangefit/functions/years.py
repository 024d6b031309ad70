"""Year-range text → year arrays.

Sheets write years as '2006-2008', '2019', reversed '2008-2006', lists on '/', ',', '，' or ';',
'2019.7', 'MY2019' or open '2018-'. Parsing stays inside Spark's expression engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rangefit.functions.text import NUMBER_RE, _col, trim_space

# Separators between the parts of a year list.
YEAR_LIST_SEPARATORS = "[/,，;]"


def year_bound(c: Column | str) -> Column:
    """One year bound: the integer part of a decimal number, else the first four consecutive digits."""
    c = _col(c)
    decimal = F.when(c.rlike(NUMBER_RE), c.try_cast("double").try_cast("int"))
    four = F.regexp_extract(c, r"([0-9]{4})", 1)
    return F.coalesce(decimal, F.when(four != F.lit(""), four.cast("int")))


def _part_years(part: Column) -> Column:
    pieces = F.split(part, "-")
    lo = year_bound(trim_space(F.get(pieces, 0)))
    hi = F.when(F.size(pieces) >= 2, year_bound(trim_space(F.get(pieces, 1)))).otherwise(lo)
    return F.when(
        lo.isNotNull() & hi.isNotNull(), F.sequence(F.least(lo, hi), F.greatest(lo, hi))
    ).otherwise(F.array().cast("array<int>"))


# The common shapes, 'yyyy' and 'yyyy-yyyy' (spaces around the dash), parsed without lambdas.
_PLAIN_RANGE = r"^([0-9]{4})(?: *- *([0-9]{4}))?$"


def year_list(c: Column | str) -> Column:
    """Distinct years named by cleaned year text, ascending; unreadable parts are skipped.

    Each part's first two '-' pieces are its bounds (one bound is used twice); bounds are put in
    order and every year between them is named. Plain 'yyyy' and 'yyyy-yyyy' cells take a
    direct path; only other shapes run the general per-part parser.
    """
    text = _col(c)
    lo_text = F.regexp_extract(text, _PLAIN_RANGE, 1)
    hi_text = F.regexp_extract(text, _PLAIN_RANGE, 2)
    lo = lo_text.cast("int")
    hi = F.when(hi_text == F.lit(""), lo).otherwise(hi_text.cast("int"))
    plain = F.sequence(F.least(lo, hi), F.greatest(lo, hi))
    parts = F.split(text, YEAR_LIST_SEPARATORS)
    general = F.array_sort(F.array_distinct(F.flatten(F.transform(parts, _part_years))))
    return F.when(text.rlike(_PLAIN_RANGE), plain).otherwise(general)
