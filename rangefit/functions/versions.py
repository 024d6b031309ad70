"""Version scopes: blank means the base version; 'Incl: GT' covers the base and GT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rangefit.functions.text import _col, trim_space

#: Words that label a version scope when they start a word and a colon follows.
SCOPE_LABELS = ("incl", "excl", "exp")
_LABEL = r"(?U)\b(?:%s)\s*:" % "|".join(
    form for word in SCOPE_LABELS for form in (word, word.title(), word.upper())
)
_ENDS_ALONE = r"(?U)(?<!\w)[A-Za-z]\s*$"
_STARTS_ALONE = r"(?U)^\s*[A-Za-z](?!\w)"
_ALONE = r"(?U)^\s*[A-Za-z]\s*$"


def has_base(v: Column | str) -> Column:
    """True when cleaned version text covers the base version: blank or starting 'incl:' in any case."""
    v = _col(v)
    return (v == F.lit("")) | F.lower(v).startswith("incl:")


def _join_lone_letters(parts: Column) -> Column:
    """Put back together what a slash between two lone letters had parted: 'K', 'T' is 'K/T'.

    The parts are walked once. A letter joined to the one before it is used up, so 'K/T/V' is
    'K/T' and 'V'.
    """

    def step(state: Column, part: Column) -> Column:
        done, used = state["done"], state["used"]
        last = F.element_at(done, -1)
        joins = ~used & last.rlike(_ENDS_ALONE) & part.rlike(_STARTS_ALONE)
        both = F.concat(F.rtrim(last), F.lit("/"), F.ltrim(part))
        grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))
        return F.struct(
            F.when(joins, grown).otherwise(F.concat(done, F.array(part))).alias("done"),
            (joins & part.rlike(_ALONE)).alias("used"),
        )

    first = F.struct(F.slice(parts, 1, 1).alias("done"), F.lit(False).alias("used"))
    return F.aggregate(F.slice(parts, 2, F.size(parts)), first, step, lambda state: state["done"])


def version_tokens(v: Column | str) -> Column:
    """Ordered distinct tokens of cleaned version text, scope labels removed."""
    parts = F.split(F.regexp_replace(_col(v), _LABEL, ""), "/")
    parts = F.when(F.size(parts) > 1, _join_lone_letters(parts)).otherwise(parts)
    return F.array_distinct(F.filter(F.transform(parts, trim_space), lambda p: p != F.lit("")))


def version_matches(
    rule_version: Column, rule_tokens: Column, atom_version: Column, atom_tokens: Column
) -> Column:
    """Does a rule's version scope capture an atom's version?

    A blank rule version captures only blank atom versions; one starting 'incl:' captures blank
    atom versions or a shared token; any other needs a shared token.
    """
    shared = F.arrays_overlap(rule_tokens, atom_tokens)
    return (
        F.when(rule_version == F.lit(""), atom_version == F.lit(""))
        .when(
            F.lower(rule_version).startswith("incl:"),
            (atom_version == F.lit("")) | shared,
        )
        .otherwise(shared)
    )


def door_key(tokens: Column) -> Column:
    """'2', '4', '2/4' or '' from door counts written in version tokens: '2dr', '4-door', '2 door'."""

    def named(count: str) -> Column:
        written = rf"(?U)(?<!\w){count}\s*-?\s*(door|dr)(?!\w)"
        return F.when(F.exists(tokens, lambda t: F.lower(t).rlike(written)), F.lit(count))

    return F.concat_ws("/", named("2"), named("4"))


def door_column_key(doors: Column) -> Column:
    """'2', '4', '2/4' or '' from a cleaned door cell: '2', '4-door', '2 DR', '4门', '2/4'."""

    def named(count: str) -> Column:
        found = F.lower(doors).rlike(rf"(?U)(?<!\w){count}(doors?|dr|门)?(?!\w)")
        return F.when(found, F.lit(count))

    return F.concat_ws("/", named("2"), named("4"))
