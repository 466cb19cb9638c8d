"""Site profiles: plain data that selects how a site's responses become listings.

``site_profiles`` (a table) names each site's host, allowed domains, field layout,
discovery mode, where availability shows and the price style.  The few remaining
choices a spider made in code are kept here as data, keyed by source, so one plan
can run every site at once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# Listing fields every typed site fills.
CORE_FIELDS = (
    "id", "url", "status", "title", "street", "streetnr", "city", "price",
    "livingsurface", "description", "photos", "countryid",
)


@dataclass(frozen=True)
class SiteRules:
    """Per-site choices beyond the ``site_profiles`` row.

    next_rule:    how the next index page is found (``next_class``, ``first_pagination``,
                  ``volgende_text``); only for ``next_walk`` discovery.
    stop_rule:    ``all_rented`` (status rule), ``all_rented_exact`` (badge exactly
                  ``Verhuurd``) or ``empty_page``; pages from the first match on drop.
    city_rule:    ``comma`` (zipcode before the comma, city after it) or ``tokens``
                  (zipcode = first two tokens, city = last token).
    price_rejects: an unparseable price sends the record to rejects instead of null.
    fields:       listing fields filled beyond the core ones.
    propertytype_label: the label read as ``propertytype``.
    """

    next_rule: str | None = None
    stop_rule: str | None = None
    city_rule: str = "comma"
    price_rejects: bool = False
    fields: tuple[str, ...] = field(default_factory=tuple)
    propertytype_label: str = "Type woning"


SITE_RULES: dict[str, SiteRules] = {
    "zonnewijk": SiteRules(
        fields=("zipcode", "propertytype", "rooms", "bedrooms", "bathrooms", "totalvolume", "deposit",
                "construction_year", "construction_type", "furnishedstate", "energylabel", "parking"),
    ),
    "grachtzicht": SiteRules(
        next_rule="next_class", stop_rule="all_rented",
        fields=("zipcode", "propertytype", "rooms", "bedrooms", "bathrooms", "totalfloors", "furnishedstate"),
        propertytype_label="Soort bouw",
    ),
    "duinrand": SiteRules(
        next_rule="next_class", stop_rule="empty_page",
        fields=("zipcode", "rooms", "bedrooms", "energylabel"),
    ),
    "kanaalhof": SiteRules(
        next_rule="next_class", price_rejects=True,
        fields=("zipcode", "propertytype", "rooms", "bedrooms", "bathrooms", "totalvolume", "deposit",
                "servicecosts", "construction_year", "construction_type", "energylabel", "parking"),
    ),
    "heidehuis": SiteRules(
        next_rule="next_class", city_rule="tokens",
        fields=("zipcode", "propertytype", "rooms", "bedrooms", "totalvolume", "furnishedstate", "parking",
                "lat", "lon"),
    ),
    "linderhof": SiteRules(
        next_rule="first_pagination",
        fields=("zipcode", "propertytype", "rooms", "bedrooms", "bathrooms", "totalfloors",
                "construction_year", "construction_type", "availablefromdate", "parking"),
    ),
    "bosrandwonen": SiteRules(next_rule="volgende_text", price_rejects=True, fields=("zipcode",)),
    "torenvast": SiteRules(
        stop_rule="all_rented_exact",
        fields=("zipcode", "propertytype", "rooms", "bedrooms", "bathrooms", "totalfloors", "totalvolume",
                "construction_type", "availablefromdate", "parking"),
    ),
    "huurplein": SiteRules(),
    "meerwonen": SiteRules(),
    "waddenhuur": SiteRules(city_rule="tokens"),
    "polderhuis": SiteRules(),
    "vestingrelo": SiteRules(),
}

HTML_SITES = (
    "zonnewijk", "grachtzicht", "duinrand", "kanaalhof", "heidehuis", "linderhof", "bosrandwonen", "torenvast",
)
FEED_DETAIL_SITES = ("meerwonen", "waddenhuur")
FEED_ONLY_SITES = ("polderhuis", "vestingrelo")
TYPED_SITES = (
    "zonnewijk", "grachtzicht", "meerwonen", "duinrand", "polderhuis", "waddenhuur", "kanaalhof",
    "vestingrelo", "heidehuis", "linderhof", "bosrandwonen", "torenvast",
)
RAW_SITES = ("huurplein",)


# The page fields that a listing column is made of, beside title, price and status, which decide on every listing.
COLUMN_FIELDS = {
    "zipcode": ("address",), "city": ("address",), "description": ("paragraphs",), "photos": ("gallery",),
    "furnishedstate": ("pairs", "paragraphs"), "lat": ("lat_text",), "lon": ("lon_text",),
    **dict.fromkeys((
        "propertytype", "livingsurface", "totalvolume", "rooms", "bedrooms", "bathrooms", "totalfloors", "construction_year",
        "construction_type", "energylabel", "availablefromdate", "available_from", "parking", "deposit", "servicecosts"), ("pairs",)),
}


def unused_fields(columns: Iterable[str]) -> set[str]:
    """Page fields that listings with only ``columns`` can do without."""
    used = {field for column in columns for field in COLUMN_FIELDS.get(column, ())}
    return {field for fields in COLUMN_FIELDS.values() for field in fields} - used


def rules_rows() -> list[tuple]:
    """The rules as rows (source, next_rule, stop_rule, city_rule, price_rejects)."""
    return [
        (src, r.next_rule, r.stop_rule, r.city_rule, r.price_rejects, r.propertytype_label)
        for src, r in SITE_RULES.items()
    ]


RULES_DDL = (
    "source string, next_rule string, stop_rule string, city_rule string, price_rejects boolean, "
    "propertytype_label string"
)
