import pytest

from quarry.llm.main_text import BlockLabeller, block_features, extract_main_text, read_blocks, train_labeller
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def model(spark):
    return train_labeller(spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet"))


def found(spark, model, pages):
    df = spark.createDataFrame([(i, page, "old") for i, page in enumerate(pages)], "id int, html string, text string")
    return [r.text for r in extract_main_text(df, model).orderBy("id").collect()]


def test_given_pages_whole(spark, model):
    """On pages that mark their article, its text is exactly what is found."""
    pages = spark.read.parquet(f"{data_dir('sf0.1')}/pages.parquet").where("html IS NOT NULL")
    rows = extract_main_text(pages, model).collect()
    wrong = [r for r in rows if r.text != "\n".join(text for path, text, _ in read_blocks(r.html) if "article" in path)]
    assert len(rows) > 1000 and len(wrong) < 0.01 * len(rows)


def test_other_layout(spark, model):
    """A page made up for the test, without the tags that name an article."""
    page = """<body><div class="menu"><li><a href="/">Home</a><li><a href="/b">News</a></div><div class="content">
    <h1>Rivers &amp;  lakes</h1><p>The first  paragraph tells of the <b>rivers</b> and where they rise in the hills.
    <p>The second one follows them down&nbsp;to the lakes, where most of the water stays for years.<script>x("</p>")</script>
    </div><div class="comments"><p>Nice read, thank you</p></div><footer>Contact us</footer></body>"""
    assert found(spark, model, [page])[0].split("\n") == [
        "Rivers & lakes",
        "The first paragraph tells of the rivers and where they rise in the hills.",
        "The second one follows them down to the lakes, where most of the water stays for years.",
    ]


def test_forms_and_open_buttons_in_an_article(spark, model):
    """A page made up for the test: its article asks for an address and leaves a button open."""
    first, second = (f"The river number {i} rises in the hills and feeds the lake on its way to the sea." for i in (1, 2))
    form = "<form><p>Your e-mail address please</p><input></form>"
    page = f"<body><form id='page'><article><p>{first}</p>{form}<button>Share<p>{second}</p></article></form><footer>Contact</footer></body>"
    assert found(spark, model, [page, page]) == [f"{first}\n{second}"] * 2
    assert extract_main_text(spark.createDataFrame([], "html string"), model).count() == 0


def test_deep_markup(spark, model):
    """A page made up for the test, whose article and footer lie 30 names above their texts."""
    open_, close = '<div class="row inner"><div class="col-md-6">' * 5, "</div></div>" * 5
    texts = [f"The river rises in the hills and feeds the lake number {i} on its way to the sea." for i in range(4)]
    inside = open_ + "".join(f"<p>{text}</p>" for text in texts) + close
    page = f"<body><article>{inside}</article><footer>{inside}</footer></body>"
    features = block_features(read_blocks(page))
    assert (features[:4] != features[4:]).any(axis=1).all()
    assert found(spark, model, [page])[0].split("\n") == texts


def test_training_reads_long_pages_to_their_end(spark, monkeypatch):
    """A page made up for the test, whose only footer follows 450 blocks."""
    seen = []
    monkeypatch.setattr(BlockLabeller, "fit", lambda self, pages: seen.extend(pages))
    page = "<article>" + "<p>some text</p>" * 450 + "</article><footer>the end</footer>"
    train_labeller(spark.createDataFrame([(page,)], "html string"))
    labels = [label for _, found in seen[:3] for label in found]
    assert labels == [1] * 450 + [0] and max(len(found) for _, found in seen) <= 200


def test_odd_pages(spark, model):
    pages = [None, "", "<!-- only this -->", "<article><p>" + "word " * 200_000, "<p>" * 3000, "</div></p><![x"]
    texts = found(spark, model, pages)
    assert texts[:3] == ["", "", ""] and texts[4] == ""
    assert texts[3] in ("", ("word " * 200_000).strip())
    assert train_labeller(spark.createDataFrame([], "html string")).article_blocks([]) == []
