"""Address columns: street and house number from a title, zipcode and city from an address line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huurlens.functions.text import _col, tokens, ustrip

# A house-number range such as "12 tm 16" or "12A tm 12C"; the first number is kept.
_RANGE = r"(?s)^(.*?)([0-9]+[A-Za-z]*)\s+tm\s+[0-9]+[A-Za-z]*"
# One trailing floor suffix (Roman numeral) dropped from a title.
_FLOOR_SUFFIX = r" (?:I|II|III|IV|V)\z"


def split_street(c: Column | str) -> Column:
    """``struct(street, streetnr)`` from a listing title.

    1. The first ``N tm M`` range becomes its first number.
    2. One trailing `` I``, `` II``, `` III``, `` IV`` or `` V`` is removed (no strip first).
    3. The text is split on white space.  When the last two tokens are digits and one
       letter they are the number (``148 A``); otherwise the last token is the number
       when it is all digits or starts with digits followed by a letter (``148A``,
       ``12A-3``).
    4. The remaining tokens joined by one space are the street.  No number gives ''.

    A blank or null title gives null fields.
    """
    s = F.regexp_replace(_col(c), _RANGE, "$1$2")
    s = F.regexp_replace(s, _FLOOR_SUFFIX, "")
    parts = tokens(s)
    n = F.size(parts)
    last = F.get(parts, n - 1)
    before = F.get(parts, n - 2)
    pair = (n > 1) & before.rlike(r"^[0-9]+$") & last.rlike(r"^[A-Za-z]$")
    single = last.rlike(r"^[0-9]+$") | last.rlike(r"^[0-9]+[A-Za-z]")
    number = F.when(pair, F.concat_ws(" ", before, last)).when(single, last).otherwise(F.lit(""))
    kept = F.when(pair, n - 2).when(single, n - 1).otherwise(n)
    street = F.array_join(F.slice(parts, 1, F.greatest(kept, F.lit(0))), " ")
    street = F.when(kept > 0, street).otherwise(F.lit(""))
    blank = _col(c).isNull() | (n == 0)
    return F.when(
        ~blank, F.struct(ustrip(street).alias("street"), ustrip(number).alias("streetnr"))
    ).otherwise(F.struct(F.lit(None).cast("string").alias("street"), F.lit(None).cast("string").alias("streetnr")))


def normalize_zipcode(c: Column | str) -> Column:
    """Zipcode without spaces; no validation or case change."""
    return F.regexp_replace(_col(c), r"(?U)\s", "")


def split_address_line(c: Column | str) -> Column:
    """``struct(zipcode, city)`` by the token rule: zipcode = token 1 + token 2 without
    commas, city = the last token (so ``2511 AB, Den Haag`` gives city ``Haag``).
    Fewer than two tokens give a null zipcode."""
    parts = tokens(c)
    n = F.size(parts)
    zipcode = F.when(n >= 2, F.replace(F.concat(F.get(parts, 0), F.get(parts, 1)), F.lit(","), F.lit("")))
    city = F.when(n >= 1, F.get(parts, n - 1))
    return F.struct(zipcode.alias("zipcode"), city.alias("city"))


def split_address_comma(c: Column | str) -> Column:
    """``struct(zipcode, city)`` from ``1234 AB, City``: the part before the first comma without
    spaces, and the stripped rest.  Without a comma, four digits and two letters are the zipcode
    and the rest is the city (``8197BS Den Haag``); other lines fall back to the token rule."""
    c = _col(c)
    has_comma = c.contains(",")
    plain = r"(?s)^\s*([0-9]{4}\s*[A-Za-z]{2})\s++(.+)$"
    by_tokens = F.when(c.rlike(plain), F.struct(
        normalize_zipcode(F.regexp_extract(c, plain, 1)).alias("zipcode"), ustrip(F.regexp_extract(c, plain, 2)).alias("city"),
    )).otherwise(split_address_line(c))
    zipcode = F.when(has_comma, normalize_zipcode(F.substring_index(c, ",", 1))).otherwise(by_tokens["zipcode"])
    rest = F.regexp_extract(c, r"(?s)^[^,]*,(.*)$", 1)
    city = F.when(has_comma, F.nullif(ustrip(rest), F.lit(""))).otherwise(by_tokens["city"])
    return F.struct(zipcode.alias("zipcode"), city.alias("city"))


def split_title_city(c: Column | str) -> Column:
    """``struct(street, streetnr, city)`` from ``Street 12 - City`` titles.

    The city is the text after the last ``-`` without ``St.``; street and number come
    from the whole title, so the street keeps the `` -`` (the number is taken from the
    title with ``-`` removed).
    """
    c = _col(c)
    city = ustrip(F.replace(F.substring_index(c, "-", -1), F.lit("St."), F.lit("")))
    parts = split_street(c)
    street = ustrip(F.replace(parts["street"], city, F.lit("")))
    number = ustrip(F.replace(parts["streetnr"], F.lit("-"), F.lit("")))
    return F.struct(street.alias("street"), number.alias("streetnr"), city.alias("city"))
