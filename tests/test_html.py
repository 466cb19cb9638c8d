"""The page reader on small hand-written pages (made up for the tests), malformed ones included."""

from huurlens.operators.html import parse_html, read_page

INDEX = """<html><body><main><div class="results">
<article class="card AVAILABLE"><a class="card-link" href="/woning/a-1/#fotos"><h2> Kerkstraat 1 </h2></a>
<span class="label"> Verhuurd
</span></article>
<article class="card"><a href="https://x.example/woning/b-2/?b=2&a=1"><h2></h2></a></article>
<article class="card"><a href="/woning/c-3/"><h2>Laan 3</h2></a><span class="label">Te huur</span>
</div><nav class="pagination"><a class="prev" href="/p/0/">Vorige</a><a class="next" href="/p/2/">Volgende</a></nav>
"""


def test_index_cards_and_links():
    page = read_page(INDEX, "class")
    assert page["is_index"]
    cards = page["cards"]
    assert [c["link"] for c in cards] == ["/woning/a-1/#fotos", "https://x.example/woning/b-2/?b=2&a=1", "/woning/c-3/"]
    assert cards[0]["status_raw"] == " Verhuurd\n"
    assert cards[0]["available_mark"] and not cards[1]["available_mark"]
    assert cards[0]["has_verhuurd"] and not cards[2]["has_verhuurd"]
    assert cards[1]["title"] == "" and cards[1]["status_raw"] is None
    assert page["badges"] == [" Verhuurd\n", "Te huur"]
    assert page["next_hrefs"] == ["/p/2/"]
    assert page["volgende_hrefs"] == ["/p/2/"]
    assert page["pagination_hrefs"] == ["/p/0/", "/p/2/"]


def test_truncated_index_keeps_complete_cards():
    body = INDEX.split('<article class="card"><a href="/woning/c-3/">')[0] + '<article class="card"><a href="/wo'
    cards = read_page(body, "class")["cards"]
    assert [c["pos"] for c in cards] == [0, 1]


def test_malformed_detail_page():
    body = (
        "<html><head><script>var t = {\"html\": \"</p>\"};</script>"
        '<meta itemprop="latitude" content="52.1"></head><body>'
        '<h1 class="title">Herengracht 12 &amp; 14</h1><div class="address">1234 AB, Den Haag</div>'
        '<div class="price">€ 1.750,- per maand</div><div class="status"><span class="label">Beschikbaar</span></div>'
        '<div class="description"><h3>Omschrijving</h3><p>Eerste <b>regel<p>Tweede&nbsp;regel</p>'
        "<p>*English*</p><p>Third</p></div>"
        '<div class="gallery"><img src="/m/1.jpg"><img data-src="/m/2.jpg">'
        '<div style="background-image:url(\'/m/3.jpg\')"></div></div>'
    )
    page = read_page(body, "class")
    assert page["title"] == "Herengracht 12 & 14"
    assert page["lat_text"] == "52.1"
    assert page["paragraphs"] == ["Eerste regel", "Tweede\xa0regel", "*English*", "Third"]
    assert page["heading"] == "Omschrijving"
    assert [g["kind"] for g in page["gallery"]] == ["src", "data-src", "style"]
    assert page["description_md"].startswith("### Omschrijving\n\nEerste **regel**")


def test_label_layouts():
    pages = {
        "class": '<div class="kenmerken"><span class="woonoppervlakte"><span>Woonoppervlakte</span>'
        '<span class="kenmerkValue">85 m²</span></span></div>',
        "strong_colon": '<div class="kenmerken"><ul><li><strong>Woonoppervlakte:</strong><span>85 m<sup>2</sup></span></li></ul></div>',
        "span": '<div class="kenmerken"><div><span>Woonoppervlakte </span><span>85 m²</span></div></div>',
        "td": '<div class="kenmerken"><table><tr><td>Woonoppervlakte<td>85 m2</tr></table></div>',
        "li": '<div class="kenmerken"><ul><li><span>Woonoppervlakte</span>85 m²</li></ul></div>',
        "feature": '<div class="kenmerken"><div class="object-feature-woonoppervlakte">'
        '<div class="object-feature-info">85 m²</div></div></div>',
    }
    for layout, body in pages.items():
        pairs = read_page(body, layout)["pairs"]
        assert len(pairs) == 1, layout
        assert pairs[0]["label"].strip().rstrip(":") == "Woonoppervlakte", layout
        assert pairs[0]["value"].replace("²", "2") in ("85 m2",), layout


def test_deep_nesting_does_not_recurse():
    body = "<div>" * 5000 + "x"
    root = parse_html(body)
    assert root.text() == "x"


def test_stray_quotes_take_linear_time():
    """Made-up broken markup: quotes that never pair up, over a whole page."""
    import time

    for tag in ('<a ">" ', '<a href="x> ', "<a '", '<a "b\'>', "<b"):
        body = '<div class="price">5</div>' + tag * (300_000 // len(tag)) + '"'
        start = time.monotonic()
        assert parse_html(body).find(lambda e: "price" in e.classes).text() == "5"
        assert time.monotonic() - start < 3, tag


def test_tag_with_unpaired_quote_ends_at_next_bracket():
    root = parse_html('<p title="a > b">one</p><p class="x>two</p><i>three</i>')
    assert [e.tag for e in root.elements()] == ["p", "p", "i"]
    assert root.text() == "onetwothree"


def test_unclosed_comment_and_tail():
    assert parse_html("<b>a</b> tail <!-- never <i>closed</i>").text() == "a tail "
    assert parse_html("<b>a</b> 1 < 2 &amp; 3").text() == "a 1 < 2 & 3"


def test_plain_pages_and_others_give_the_same_fields():
    body = (
        '<!DOCTYPE html><main><h1 class="title">Kade 1</h1><div class="price">&euro; 900</div><div class="kenmerken"><ul>'
        '<li><span>Inhoud</span>12<li><span>Borg</span>5</ul></div><script>var a = "</p>";</script>'
        '<div class="description"><p>een<p>twee<br/>drie</div></main>'
    )
    page = read_page(body, "li")
    assert page["pairs"] == [{"label": "Inhoud", "value": "12"}, {"label": "Borg", "value": "5"}]
    assert page["price_text"] == "€ 900" and page["paragraphs"] == ["een", "tweedrie"]
    for other in ("<!-- <p> -->", "<!-- a > b -->", '<img alt="a > b">', "<img alt='<p>'>"):  # read tag by tag
        assert read_page(other + body, "li") == page


def test_only_the_named_fields_are_read():
    body = '<h1 class="title">Kade 1</h1><div class="price">900</div>'
    assert read_page(body, "li", fields=["price_text", "is_detail"]) == {"price_text": "900", "is_detail": True}
