"""Text cleaning, token lists, numbers and natural ordering as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: every Unicode separator (Zs, Zl, Zp). Tabs and other control characters
# are category C and are deleted before trimming.
_OUTER_SPACE = r"^\p{Z}+|\p{Z}+$"
# A decimal number as sheets write it: optional sign, digits with an optional fraction, or a
# bare fraction, with an optional exponent. Guards casts, since Spark also accepts '8f'.
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Trim outer Unicode white space (including U+3000); inner spaces stay."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def clean(c: Column | str) -> Column:
    """Canonical cell text: null → '', NBSP → space, category-C characters deleted, outer space trimmed.

    Case and inner spaces are kept. Zero-width spaces, BOMs, tabs and newlines vanish anywhere.
    The result is never null and cleaning is idempotent.
    """
    text = F.coalesce(_col(c).cast("string"), F.lit(""))
    text = F.translate(text, "\u00a0", " ")
    text = F.regexp_replace(text, r"\p{C}", "")
    return trim_space(text)


def split_distinct(c: Column | str, sep_regex: str) -> Column:
    """Split cleaned text on a separator regex; trim pieces, drop blanks, keep first occurrences."""
    pieces = F.transform(F.split(_col(c), sep_regex), lambda p: trim_space(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def to_number(c: Column | str) -> Column:
    """Parse a decimal number, or null when the text is not one."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_RE), c.try_cast("double"))


def format_number(c: Column | str) -> Column:
    """Render a double the way sheets write it: whole numbers without '.0'."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c == F.floor(c), c.cast("decimal(38,0)").cast("string")
    ).otherwise(c.cast("string"))


def natural_key(c: Column | str) -> Column:
    """Sort key for natural order: lower-cased text cut into digit and non-digit runs.

    Digit runs compare as numbers and sort before text runs, so 'GT40' < 'GT500' < 'GTa'.
    The key is an array of structs, which Spark orders element by element.
    """
    runs = F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[0-9]+|[^0-9]+"), 0)

    def run_key(r: Column) -> Column:
        digits = r.rlike("^[0-9]")
        return F.struct(
            F.when(digits, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
            F.when(digits, r.try_cast("decimal(38,0)"))
            .otherwise(F.lit(0).cast("decimal(38,0)"))
            .alias("num"),
            F.when(digits, F.lit("")).otherwise(r).alias("txt"),
        )

    return F.transform(runs, run_key)


def natural_sorted(arr: Column | str) -> Column:
    """Sort an array of strings in natural order, ties by code point."""
    keyed = F.transform(_col(arr), lambda x: F.struct(natural_key(x).alias("k"), x.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])
