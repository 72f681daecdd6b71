"""Column expressions for taxon names and other text.

All helpers return ``Column`` objects and stay inside whole-stage codegen; none is
a Python UDF. Null handling is explicit: the survey rules treat a null name as
"matches no pattern" and a missing word as the text ``NA``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word that stands in for a missing genus or species word in a binomial.
MISSING_WORD = "NA"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim spaces at both ends; empty text becomes null. Inner spaces and case stay."""
    t = F.trim(col_of(c))
    return F.when(t != "", t)


def first_word(c: Column | str) -> Column:
    """Text before the first space (the whole text if it has none); null stays null."""
    return F.substring_index(col_of(c), " ", 1)


def nth_word(c: Column | str, n: int) -> Column:
    """The n-th (1-based) space-separated word, or null when the text has fewer words."""
    return F.get(F.split(col_of(c), " "), n - 1)


def binomial(genus: Column | str, species: Column | str) -> Column:
    """First word of genus, a space, first word of species; a null word reads ``NA``.

    Varieties, forms and other qualifiers after the first species word are dropped,
    so ``Alpha una var. b`` and ``Alpha una f`` both reduce to ``Alpha una``.
    """
    return F.concat(
        F.coalesce(first_word(genus), F.lit(MISSING_WORD)),
        F.lit(" "),
        F.coalesce(first_word(species), F.lit(MISSING_WORD)),
    )


def first_two_words(c: Column | str) -> Column:
    """First two space-separated words joined by a space; a missing word reads ``NA``."""
    c = col_of(c)
    return F.concat(
        F.coalesce(nth_word(c, 1), F.lit(MISSING_WORD)),
        F.lit(" "),
        F.coalesce(nth_word(c, 2), F.lit(MISSING_WORD)),
    )


def truncate_name_if(c: Column | str, pattern: str) -> Column:
    """Keep only the first two words of names matching ``pattern``; others unchanged."""
    c = col_of(c)
    return F.when(c.rlike(pattern), first_two_words(c)).otherwise(c)


def strip_parentheticals(c: Column | str) -> Column:
    """Remove every non-empty ``(...)`` and the white space before it."""
    return F.regexp_replace(col_of(c), r"\s*\([^)]+\)", "")


def any_pattern(patterns: Iterable[str]) -> str:
    """One regex alternation of the given patterns, kept as regexes (a dot is any character)."""
    pats = list(patterns)
    if not pats:
        raise ValueError("at least one pattern is required")
    return "|".join(f"(?:{p})" for p in pats)


def matches_any(c: Column | str, patterns: Iterable[str]) -> Column:
    """True when the text matches any pattern; null text gives false, never null."""
    return F.coalesce(col_of(c).rlike(any_pattern(patterns)), F.lit(False))


def matches_none(c: Column | str, patterns: Iterable[str]) -> Column:
    """True when the text matches no pattern; null text counts as matching none."""
    return ~matches_any(c, patterns)


def not_in(c: Column | str, values: Iterable[str]) -> Column:
    """True unless the value is one of ``values``; a null value is kept (true)."""
    return ~F.coalesce(col_of(c).isin(list(values)), F.lit(False))


def recode(c: Column | str, old: Iterable[str], new: str) -> Column:
    """Replace any of ``old`` by ``new``; other values, nulls included, stay."""
    c = col_of(c)
    return F.when(c.isin(list(old)), F.lit(new)).otherwise(c)


def decimal_text_to_double(c: Column | str, null_tokens: Iterable[str] = ("NA", "")) -> Column:
    """Parse decimal text after trimming; the null tokens and unparsable text give null."""
    t = F.trim(col_of(c))
    return F.when(~t.isin(list(null_tokens)), t.try_cast("double"))
