"""Places of known values on made-up pages."""

from huurlens.operators.html import texts_by_place
from huurlens.plans.drafts import draft_site_rules, rate_places


def test_texts_by_place():
    page = ('before<p class="a b">one &amp; <!-- <b>no</b> -->two<br>three</p> \n <script>var x = "<i>4</i>";</script>five'
            '<style>p {}</style><P CLASS="a b">six</P><i class="">seven</i><b>cut off')
    assert texts_by_place(page) == {"p.a b": ["one & two", "six"], "br": ["three"], "/script": ["five"], "i": ["seven"]}
    assert texts_by_place(None) == texts_by_place("text") == {}


def test_places_are_rated_by_pages_and_texts(spark):
    pages = [
        (1, "s", '<h1>Laan 1</h1><i>1234 ab</i><i>Laan1, Ede</i><b>.</b>', "Laan 1", "1234AB"),
        (1, "s", '<h1>Laan 1</h1><i>1234 ab</i><i>Laan1, Ede</i><b>.</b>', "Laan 1", "1234AB"),  # stored twice
        (2, "s", "<h1>Weg 2</h1><i>x</i><b>.</b>", "Weg 2", None),
        (3, "s", "<h1>Other</h1><b>.</b>", "Pad 3", " "),
        (4, "t", None, "Pad 3", "1234AB"),
    ]
    df = spark.createDataFrame(pages, "response_id long, source string, body string, title string, zipcode string")
    got = {tuple(r)[:7]: (r.recall, r.precision) for r in rate_places(df, ("title", "zipcode")).collect()}
    assert got == {
        ("s", "title", "h1", 3, 2, 3, 2): (2 / 3, 2 / 3),
        ("s", "title", "i", 3, 1, 3, 1): (1 / 3, 1 / 3),
        ("s", "zipcode", "i", 1, 1, 2, 1): (1.0, 0.5),
    }


def test_titles_are_found_in_headings(spark, data_dir):
    found = draft_site_rules(spark, f"{data_dir}/sf0.01").where("field = 'title' and place = 'h1.title'").collect()
    assert found and all(r.precision > 0.5 for r in found)
