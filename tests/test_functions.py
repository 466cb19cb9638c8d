"""Value vectors for the column functions, traced by hand from the listing rules."""

import pytest
from pyspark.sql import functions as F

from huurlens import functions as hf


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("Verhuurd", "rented"), ("  Verhuurd \n", "rented"), ("Onder optie", "rented"),
        ("ONDER BOD", "rented"), ("Verhuurd onder voorbehoud", "rented"), ("Recently rented", "rented"),
        (" verhuurd ", "rented"),
        ("Beschikbaar", "available"), ("Verkocht", "available"), ("rented", "available"),
        ("- verhuurd -", "available"), ("", "available"), (None, "available"),
    ],
)
def test_normalize_status(spark, raw, expected):
    assert one(spark, hf.normalize_status, raw) == expected


@pytest.mark.parametrize(
    "title,street,nr",
    [
        ("Herengracht 148", "Herengracht", "148"),
        ("Herengracht 148 A", "Herengracht", "148 A"),
        ("Herengracht 148A", "Herengracht", "148A"),
        ("Herengracht 148 II", "Herengracht", "148"),
        ("Herengracht 148 A III", "Herengracht", "148 A"),
        ("Herengracht 148 VI", "Herengracht 148 VI", ""),
        ("Herengracht 12 tm 16", "Herengracht", "12"),
        ("Herengracht 12A tm 12C", "Herengracht", "12A"),
        ("Herengracht 12-3", "Herengracht 12-3", ""),
        ("Herengracht 12A-3", "Herengracht", "12A-3"),
        ("Herengracht 12 hs", "Herengracht 12 hs", ""),
        ("Herengracht 12 I ", "Herengracht", "12 I"),
        ("2e Jan Steenstraat 5", "2e Jan Steenstraat", "5"),
        ("Laan van Karel V", "Laan van Karel", ""),
        ("12", "", "12"),
    ],
)
def test_split_street(spark, title, street, nr):
    r = one(spark, hf.split_street, title)
    assert (r["street"], r["streetnr"]) == (street, nr)


def test_split_street_blank(spark):
    assert one(spark, hf.split_street, "   ")["street"] is None
    assert one(spark, hf.split_street, None)["streetnr"] is None


@pytest.mark.parametrize(
    "style,text,expected",
    [
        ("per_month", "€ 1.750,- per maand", 1750),
        ("per_month", "Prijs op aanvraag", None),
        ("per_month_caps", "€ 1.750,- Per maand", 1750),
        ("bare", "€ 1.750,-", 1750),
        ("second_token", "€ 1.750 p/m", 1750),
        ("second_token_commas", "€ 1.250,50", 1250),
        ("second_token_commas", "€ 3.200,-", 3200),
        ("last_token", "€ 3.200", 3200),
        ("euro_regex", "€ 950,-", 950),
        ("euro_regex", "€ 1.250,-", 1250),
        ("euro_regex", "Huurprijs €1.250,50 p/m", 1250),
        ("euro_regex", "- verhuurd -", None),
        ("number", "1575", 1575),
    ],
)
def test_parse_price(spark, style, text, expected):
    assert one(spark, lambda c: hf.parse_price(c, style), text) == expected
    by_column = spark.createDataFrame([(text, style)], "v string, s string")
    assert by_column.select(hf.parse_price(F.col("v"), F.col("s")).alias("r")).first()["r"] == expected


@pytest.mark.parametrize(
    "fn,text,expected",
    [
        (hf.parse_measure, "ca. 72,5 m2", 72),
        (hf.parse_measure, "85 m²", 85),
        (hf.parse_measure, "110 m2", 110),
        (hf.parse_measure, "328 m³", 328),
        (hf.parse_measure, "onbekend", None),
        (hf.first_int, "6 kamers (5 slaapkamers)", 6),
        (hf.parse_bedrooms, "6 kamers (5 slaapkamers)", 5),
        (hf.parse_bedrooms, "2 kamers (1 slaapkamer)", 1),
        (hf.parse_year, "1906-1930", 1930),
        (hf.parse_year, "1907", 1907),
        (hf.parse_costs, "€ 2.375,-", 2375),
    ],
)
def test_numbers(spark, fn, text, expected):
    assert one(spark, fn, text) == expected


def test_address_line(spark):
    r = one(spark, hf.split_address_line, "2511 AB, Den Haag")
    assert (r["zipcode"], r["city"]) == ("2511AB", "Haag")
    r = one(spark, hf.split_address_line, "2511AB Leiden")
    assert (r["zipcode"], r["city"]) == ("2511ABLeiden", "Leiden")
    r = one(spark, hf.split_address_comma, "2511 AB, Den Haag")
    assert (r["zipcode"], r["city"]) == ("2511AB", "Den Haag")


def test_title_city(spark):
    r = one(spark, hf.split_title_city, "Kerkstraat 12 - Laren")
    assert (r["street"], r["streetnr"], r["city"]) == ("Kerkstraat 12 -", "", "Laren")


def test_available_from(spark):
    assert one(spark, hf.available_from_text, "Beschikbaar per 15-02-2024") == "15-02-2024"
    assert str(one(spark, hf.available_from_date, "Beschikbaar per 15-02-2024")) == "2024-02-15"
    assert one(spark, hf.available_from_date, "Per direct beschikbaar") is None


@pytest.mark.parametrize(
    "base,href,expected",
    [
        ("https://www.a.example/aanbod/", "/woning/x-1/#fotos", "https://www.a.example/woning/x-1/"),
        ("https://www.a.example/aanbod/", "HTTPS://WWW.A.Example/Woning/X?b=2&a=1", "https://www.a.example/Woning/X?a=1&b=2"),
        ("https://www.a.example/aanbod/", "/w/?utm_source=feed&ref=aanbod", "https://www.a.example/w/?ref=aanbod&utm_source=feed"),
        ("https://www.a.example/aanbod/page/2/", "../3/", "https://www.a.example/aanbod/page/3/"),
        ("https://www.a.example/aanbod/", "?_paged=2", "https://www.a.example/aanbod/?_paged=2"),
        ("https://www.a.example/x", "//cdn.b.example/p", "https://cdn.b.example/p"),
        ("https://www.a.example/x", "/q?a-b=1&a=2", "https://www.a.example/q?a=2&a-b=1"),
    ],
)
def test_canonical_url(spark, base, href, expected):
    df = spark.createDataFrame([(base, href)], "b string, h string")
    assert df.select(hf.canonical_url("b", "h").alias("r")).first()["r"] == expected


def test_hosts(spark):
    df = spark.createDataFrame(
        [("https://api.polderhuis.example/x",), ("https://evilpolderhuis.example/",), ("/rel",)], "u string"
    )
    rows = df.select(
        hf.host_allowed(hf.url_host("u"), F.array(F.lit("polderhuis.example"))).alias("ok")
    ).collect()
    assert [r.ok for r in rows] == [True, False, False]
