"""Text cleaning columns: Unicode strip, white space collapse, status normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw availability texts that mean the home is taken (compared stripped and lower-cased).
RENTED_STATUSES = ["verhuurd", "onder optie", "onder bod", "verhuurd onder voorbehoud", "recently rented"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (newlines and no-break spaces too)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Collapse runs of white space to one space, then strip."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s{2,}|[^\S ]", " "))  # single spaces stay as they are


def tokens(c: Column | str) -> Column:
    """Split on runs of white space, dropping empty tokens (like Python's ``str.split()``)."""
    return F.filter(F.split(ustrip(c), r"(?U)\s+"), lambda t: t != F.lit(""))


def normalize_status(c: Column | str) -> Column:
    """``rented`` for the rented statuses; anything else, null and '' included, is ``available``."""
    return F.when(F.lower(ustrip(c)).isin(RENTED_STATUSES), F.lit("rented")).otherwise(F.lit("available"))


def is_rented(c: Column | str) -> Column:
    return F.coalesce(F.lower(ustrip(c)).isin(RENTED_STATUSES), F.lit(False))


def clean_label(c: Column | str) -> Column:
    """A label as written, without surrounding white space and a trailing colon."""
    return ustrip(F.regexp_replace(ustrip(c), r":$", ""))


def description_text(paragraphs: Column | str, marker: str = "*English*") -> Column:
    """Paragraph texts (collapsed) joined by newlines, cut before the translation marker."""
    cleaned = F.transform(_col(paragraphs), lambda p: collapse_ws(p))

    def join(texts: Column) -> Column:
        cut = F.array_position(texts, F.lit(marker))
        return F.array_join(F.when(cut > 0, F.slice(texts, 1, cut - 1)).otherwise(texts), "\n")

    return ustrip(F.get(F.transform(F.array(cleaned), join), 0))  # so that paragraphs are cleaned once, not at each use


def furnished_flag(specs: Column | str, description: Column | str) -> Column:
    """``furnished`` when specifications say ``Gemeubileerd`` or the text says ``gemeubileerd``.

    Case-sensitive substrings, so ``ongemeubileerd`` also counts.
    """
    hit = F.coalesce(_col(specs).contains("Gemeubileerd"), F.lit(False)) | F.coalesce(
        _col(description).contains("gemeubileerd"), F.lit(False)
    )
    return F.when(hit, F.lit("furnished"))


def available_from_text(c: Column | str) -> Column:
    """Availability text without a leading ``Beschikbaar per ``."""
    return F.regexp_replace(ustrip(c), r"^Beschikbaar per ", "")


def available_from_date(c: Column | str) -> Column:
    """The availability text read as a dd-MM-yyyy date, else null."""
    return F.try_to_date(available_from_text(c), "dd-MM-yyyy")
