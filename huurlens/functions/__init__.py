"""Column functions over whole tables, built from Spark's own expressions (no Python UDFs)."""

from huurlens.functions.address import (
    normalize_zipcode,
    split_address_comma,
    split_address_line,
    split_street,
    split_title_city,
)
from huurlens.functions.numbers import (
    PRICE_STYLES,
    digits_to_int,
    first_int,
    parse_bedrooms,
    parse_costs,
    parse_measure,
    parse_price,
    parse_year,
)
from huurlens.functions.text import (
    RENTED_STATUSES,
    available_from_date,
    available_from_text,
    clean_label,
    collapse_ws,
    description_text,
    furnished_flag,
    is_rented,
    normalize_status,
    tokens,
    ustrip,
)
from huurlens.functions.urls import (
    absolute_url,
    canonical_url,
    gallery_urls,
    host_allowed,
    page_param,
    style_url,
    unescape_slashes,
    url_host,
)

__all__ = [
    "PRICE_STYLES", "RENTED_STATUSES", "absolute_url", "available_from_date", "available_from_text",
    "canonical_url", "clean_label", "collapse_ws", "description_text", "digits_to_int", "first_int",
    "furnished_flag", "gallery_urls", "host_allowed", "is_rented", "normalize_status", "normalize_zipcode",
    "page_param", "parse_bedrooms", "parse_costs", "parse_measure", "parse_price", "parse_year",
    "split_address_comma", "split_address_line", "split_street", "split_title_city", "style_url", "tokens",
    "unescape_slashes", "url_host", "ustrip",
]
