"""Number columns from Dutch listing text: prices, costs, areas, counts, years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huurlens.functions.text import _col, tokens, ustrip

PRICE_STYLES = (
    "per_month", "per_month_caps", "bare", "second_token", "second_token_commas",
    "last_token", "euro_regex", "number",
)


def _drop(c: Column, *parts: str) -> Column:
    for part in parts:
        c = F.replace(c, F.lit(part), F.lit(""))
    return c


def digits_to_int(c: Column) -> Column:
    """The stripped text as int when it is all digits, else null."""
    s = ustrip(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))


def _euro_amount(c: Column) -> Column:
    amount = F.regexp_extract(c, r"€\s?([0-9][0-9.]*)", 1)
    return F.regexp_replace(F.nullif(amount, F.lit("")), r"\.", "")


def price_text_by_style(c: Column | str, style: str) -> Column:
    c = _col(c)
    if style == "per_month":
        return _drop(c, "€", ",-", ".", " per maand")
    if style == "per_month_caps":
        return _drop(c, ".", ",- Per maand", "€")
    if style == "bare":
        return _drop(c, "€", ",-", ".")
    if style == "second_token":
        return _drop(F.get(tokens(c), 1), ".")
    if style == "second_token_commas":
        t = F.get(tokens(c), 1)
        return _drop(F.regexp_replace(_drop(t, ",-"), r",[0-9]*$", ""), ",", ".")
    if style == "last_token":
        parts = tokens(c)
        return _drop(F.get(parts, F.size(parts) - 1), ".")
    if style == "euro_regex":
        return _euro_amount(c)
    if style == "number":
        return F.regexp_replace(ustrip(c), r"\.0+$", "")
    raise ValueError(f"unknown price style {style!r}")


def parse_price(c: Column | str, style: str | Column) -> Column:
    """Whole euros from price text by a site's price style; unparseable text gives null.

    ``style`` is one style name or a column holding it (for plans over many sites).
    """
    if isinstance(style, str):
        return digits_to_int(price_text_by_style(c, style))
    expr = None
    for name in PRICE_STYLES:
        branch = digits_to_int(price_text_by_style(c, name))
        expr = F.when(style == name, branch) if expr is None else expr.when(style == name, branch)
    return expr


def parse_costs(c: Column | str) -> Column:
    """Deposit or service costs text (``€ 1.250,-``) as a whole number."""
    return digits_to_int(_drop(_col(c), "€", ",-", "."))


def parse_measure(c: Column | str) -> Column:
    """Area or volume (``ca. 72,5 m2``, ``85 m²``) as the whole number before a decimal comma."""
    s = ustrip(_drop(_col(c), "ca.", "m²", "m³", "m2", "m3"))
    whole = F.substring_index(s, ",", 1)
    return digits_to_int(_drop(whole, "."))


def first_int(c: Column | str) -> Column:
    """The first run of digits in the text, as int."""
    found = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.nullif(found, F.lit("")).try_cast("int")


def parse_bedrooms(c: Column | str) -> Column:
    """The count before ``slaapkamer`` or ``slaapkamers`` (``6 kamers (5 slaapkamers)`` → 5)."""
    found = F.regexp_extract(_col(c), r"([0-9]+)\s*slaapkamers?", 1)
    return F.nullif(found, F.lit("")).try_cast("int")


def parse_year(c: Column | str) -> Column:
    """A year, or the end of a period (``1906-1930`` → 1930)."""
    return digits_to_int(F.substring_index(_col(c), "-", -1))
