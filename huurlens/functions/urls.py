"""URL columns: absolute and canonical forms, hosts, built listing URLs, photo lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from huurlens.functions.text import _col, ustrip

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?"


def absolute_url(base: Column | str, href: Column | str) -> Column:
    """Resolve ``href`` against the page URL ``base`` (scheme, ``//host``, ``/path``,
    ``?query``, ``#fragment`` and relative paths)."""
    base, href = _col(base), ustrip(_col(href))
    origin = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(base, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    no_frag = F.regexp_replace(base, r"(?s)#.*$", "")
    no_query = F.regexp_replace(no_frag, r"(?s)\?.*$", "")
    directory = F.regexp_extract(no_query, r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(?:/.*)?/)", 1)
    directory = F.when(directory == "", F.concat(origin, F.lit("/"))).otherwise(directory)
    return (
        F.when(href.isNull(), F.lit(None))
        .when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, href))
        .when(href.startswith("?"), F.concat(no_query, href))
        .when(href.startswith("#"), F.concat(no_frag, href))
        .when(href == "", base)
        .otherwise(F.concat(directory, href))
    )


def _remove_dot_segments(path: Column) -> Column:
    segs = F.split(path, "/")
    kept = F.aggregate(
        F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0))),
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    ends_with_dir = path.rlike(r"/\.\.?$")
    joined = F.concat(F.lit("/"), F.array_join(kept, "/"))
    joined = F.when(ends_with_dir & ~joined.endswith("/"), F.concat(joined, F.lit("/"))).otherwise(joined)
    return F.when(path.contains("/."), joined).otherwise(path)


def _sorted_query(query: Column) -> Column:
    params = F.filter(F.split(query, "&"), lambda p: p != "")
    keyed = F.transform(
        params,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(p.contains("="), F.regexp_extract(p, r"(?s)^[^=]*=(.*)$", 1)).otherwise(F.lit("")).alias("v"),
            p.alias("p"),
        ),
    )
    ordered = F.transform(F.array_sort(keyed), lambda s: s["p"])
    return F.when(F.size(params) > 0, F.concat(F.lit("?"), F.array_join(ordered, "&"))).otherwise(F.lit(""))


def canonical_url(base: Column | str, href: Column | str) -> Column:
    """The link as the crawl compares it: resolved against the page URL, scheme and host
    lower-cased, ``#fragment`` removed, query parameters sorted by name then value.
    Case of path and query is kept."""
    full = F.regexp_replace(absolute_url(base, href), r"(?s)#.*$", "")
    matched = full.rlike(_PARTS)
    scheme = F.lower(F.regexp_extract(full, _PARTS, 1))
    host = F.lower(F.regexp_extract(full, _PARTS, 2))
    path = _remove_dot_segments(F.regexp_extract(full, _PARTS, 3))
    query = F.regexp_replace(F.regexp_extract(full, _PARTS, 4), r"^\?", "")
    return F.when(matched, F.concat(scheme, F.lit("://"), host, path, _sorted_query(query))).otherwise(full)


def url_host(c: Column | str) -> Column:
    """Lower-cased host of an absolute URL, null when there is none."""
    host = F.regexp_extract(_col(c), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def host_allowed(host: Column, domains: Column) -> Column:
    """Whether ``host`` equals one of ``domains`` or is a subdomain of one."""
    return F.coalesce(
        F.exists(domains, lambda d: (host == F.lower(d)) | host.endswith(F.concat(F.lit("."), F.lower(d)))),
        F.lit(False),
    )


def page_param(c: Column | str, name: str = "_paged") -> Column:
    """The integer value of query parameter ``name`` (``?_paged=3`` → 3)."""
    found = F.regexp_extract(_col(c), rf"[?&]{name}=([0-9]+)", 1)
    return F.nullif(found, F.lit("")).try_cast("int")


def style_url(c: Column | str) -> Column:
    """The first ``url(...)`` of an inline style, quotes kept."""
    return F.nullif(F.regexp_extract(_col(c), r"url\(([^)]*)\)", 1), F.lit(""))


def unescape_slashes(c: Column | str) -> Column:
    r"""``\/`` read as ``/`` (escaped slashes in feed URLs)."""
    return F.replace(_col(c), F.lit("\\/"), F.lit("/"))


def gallery_urls(gallery: Column | str, page_url: Column | str) -> Column:
    """Absolute photo URLs of a gallery in order: img src, else data-src, else the style url().

    Relative URLs get the page's scheme and host; ``\\/`` becomes ``/``.
    """
    origin = F.regexp_extract(_col(page_url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)

    def one(item: Column) -> Column:
        raw = F.when(item["kind"] == "style", style_url(item["value"])).otherwise(item["value"])
        raw = unescape_slashes(ustrip(raw))
        bare = F.ltrim(raw, F.lit("\"'"))  # a style's url() may keep its quotes
        return F.when(bare.rlike(_SCHEME) | bare.startswith("//"), raw).when(
            raw.startswith("/"), F.concat(origin, raw)
        ).otherwise(F.concat(origin, F.lit("/"), raw))

    return F.filter(F.transform(_col(gallery), one), lambda u: u.isNotNull())


def same_path(a: Column | str, b: Column | str) -> Column:
    """Whether two URLs have the same path, a slash at its end aside; their host and query may differ."""

    def path(c: Column | str) -> Column:
        return F.regexp_extract(_col(c), r"^[^:/?#]+://[^/?#]*([^?#]*?)/*(?:[?#].*)?$", 1)

    return path(a) == path(b)
