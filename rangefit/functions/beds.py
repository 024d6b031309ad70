"""Bed-length test: a bed '6.5' fits rules '6.5', '6.5-8', '5.5/6.5' or '8-6'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rangefit.functions.text import _col, format_number, to_number, trim_space


def _bed_piece_matches(bed: Column, piece: Column) -> Column:
    bed_n = to_number(bed)
    piece_n = to_number(piece)
    lo = to_number(trim_space(F.regexp_extract(piece, r"^([^-]*)-", 1)))
    hi = to_number(trim_space(F.regexp_extract(piece, r"^[^-]*-(.*)$", 1)))
    has_range = piece.contains("-") & lo.isNotNull() & hi.isNotNull()
    return (
        (bed == piece)
        | (bed_n.isNotNull() & piece_n.isNotNull() & (bed_n == piece_n))
        | (
            bed_n.isNotNull()
            & has_range
            & (bed_n >= F.least(lo, hi))
            & (bed_n <= F.greatest(lo, hi))
        )
    )


def bed_matches(bed: Column | str, rule_bed: Column | str) -> Column:
    """Cleaned atom bed against cleaned rule bed.

    Equal text; else both numbers and equal as numbers; else the rule has '/' and some piece
    passes; else the rule is a numeric 'x-y' and the bed a number between them, either order.
    A blank side matches only a blank side.
    """
    bed, rule_bed = _col(bed), _col(rule_bed)
    return (bed == rule_bed) | (
        (bed != F.lit(""))
        & (rule_bed != F.lit(""))
        & F.exists(F.split(rule_bed, "/"), lambda p: _bed_piece_matches(bed, trim_space(p)))
    )


def bed_span(beds: Column) -> Column:
    """low and high of all numbers and range ends in an array of bed texts, and the other labels.

    Labels are the non-numeric pieces in first-seen order.
    """
    pieces = F.filter(
        F.flatten(F.transform(beds, lambda b: F.transform(F.split(b, "/"), lambda p: trim_space(p)))),
        lambda p: p != F.lit(""),
    )

    def numbers_of(p: Column) -> Column:
        lo = to_number(trim_space(F.regexp_extract(p, r"^([^-]*)-", 1)))
        hi = to_number(trim_space(F.regexp_extract(p, r"^[^-]*-(.*)$", 1)))
        n = to_number(p)
        return (
            F.when(p.contains("-") & lo.isNotNull() & hi.isNotNull(), F.array(lo, hi))
            .when(n.isNotNull(), F.array(n))
        )

    numbers = F.flatten(F.filter(F.transform(pieces, numbers_of), lambda a: a.isNotNull()))
    labels = F.array_distinct(F.filter(pieces, lambda p: numbers_of(p).isNull()))
    return F.struct(
        F.array_min(numbers).alias("low"), F.array_max(numbers).alias("high"), labels.alias("labels")
    )


def bed_envelope(beds: Column) -> Column:
    """Envelope of an array of bed texts: 'lo-hi' (or 'lo'), then labels; whole numbers drop '.0'."""
    found = bed_span(beds)
    lo, hi, labels = found["low"], found["high"], found["labels"]
    span = F.when(
        lo.isNotNull(),
        F.when(lo == hi, format_number(lo)).otherwise(
            F.concat(format_number(lo), F.lit("-"), format_number(hi))
        ),
    )
    return F.array_join(F.concat(F.filter(F.array(span), lambda x: x.isNotNull()), labels), "/")
