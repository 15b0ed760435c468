"""Vector search against brute force, and page texts; all rows are made up for the tests."""

import numpy as np

from candlewick.llm.nearest import nearest_vectors
from candlewick.llm.pages import main_texts


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(600, 24)))}
    vectors |= {i: vectors[3] for i in range(600, 700)}  # many equal vectors
    odd = [(900, None), (901, [0.0] * 24), (902, [None] * 24), (903, [float("nan")] * 24), (904, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, "vec_id % 20 = 0").toPandas().sort_values(["query_id", "rank"])
    ids, all_of = np.array(list(vectors)), np.array(list(vectors.values()))
    right = 0
    for q in ids[ids % 20 == 0]:
        score = (all_of * all_of[q]).sum(1)
        order = [int(i) for i in np.lexsort((ids, -score)) if i != q][:20]
        mine = found[found.query_id == q]
        assert mine["rank"].tolist() == list(range(1, 21))
        right += len(set(order) & set(mine.vec_id))
    assert right >= 0.95 * 20 * (ids % 20 == 0).sum() and not set(found.query_id) & {900}
    assert nearest_vectors(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_page_texts(spark):
    page = lambda body: f"<html><head><title>t</title></head><body><nav>menu</nav>{body}<footer>f</footer></body></html>"
    pages = {
        1: page("<article><h1>A &amp; B</h1><p><b>first<br>line<p>second <i>part</i></p><div class='comments'>no</div></article>"),
        2: page("<div class=ad>buy</div><p>plain text"), 3: None, 4: "", 5: "no markup &lt;here&gt;"}
    pages |= {i: page(f"<div><p>slogan of the site</p></div><p>text {i}</p>") for i in range(10, 20)}
    table = spark.createDataFrame([(i, f"https://{'site' if i >= 10 else i}.example/{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_texts(table).collect()}
    assert found == {1: "A & B\n\nfirst line\n\nsecond part", 2: "plain text", 3: "", 4: "", 5: "no markup <here>"} | {i: f"text {i}" for i in range(10, 20)}
    assert main_texts(table.limit(0)).count() == 0


def test_wrappers_named_like_asides(spark):
    pages = {
        1: "<div class='content has-sidebar'><article><p>the article</p></article><div class=sidebar>links</div></div>",
        2: "<div id=with-header><p>most of the text of this page</p><div class=related>more</div></div><div>end</div>",
        3: "<article><p>the article of the page</p></article><div class=related><article>card</article></div>"}
    table = spark.createDataFrame([(i, f"https://{i}.example/", h) for i, h in pages.items()], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_texts(table).collect()} == {1: "the article", 2: "most of the text of this page\n\nend", 3: "the article of the page"}


def test_templates_in_articles_and_of_some_layouts(spark):
    own = lambda i: " ".join(f"word{i}x{k}" for k in range(20))
    menu = "<div class=x><a href=/a>Start</a> <a href=/b>Offers</a></div>"
    articles = {i: f"<article>{menu}<p>{own(i)}</p></article>" for i in range(10)}
    copies = {i: f"<article><p>{own(99)}</p><p>{own(98)}</p></article>" for i in range(10, 30)}
    changed = {i: f"<article><p>{own(97)}</p><p>{own(96)}</p><p>changed {i}</p></article>" for i in range(30, 40)}
    layouts = {i: f"<div><p>slogan of layout {i % 4}</p></div><p>{own(i)}</p>" for i in range(40, 80)}
    pages = [(i, f"https://{'b' if i >= 40 else 'a'}.example/{i}", h) for i, h in (articles | copies | changed | layouts).items()]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == ({i: own(i) for i in [*articles, *layouts]} | {i: f"{own(99)}\n\n{own(98)}" for i in copies}
                     | {i: f"{own(97)}\n\n{own(96)}\n\nchanged {i}" for i in changed})


def test_names_that_only_contain_an_aside_word(spark):
    names = ["id=related-work", "class='share-price'", 'class="notice-period"', "class=menu"]
    kept = "".join(f"<div {name}><p>kept {k}</p></div>" for k, name in enumerate(names))
    gone = "<div class='site-header'>a</div><div class='ad-slot-1'>b</div><ul class=menu><li><a href=/>c</a></ul><div class='box comments'>d</div>"
    html = f"<article><p>{'long text ' * 20}</p>{kept}{gone}</article>"
    text = main_texts(spark.createDataFrame([(1, "https://a.example/", html)], "page_id long, url string, html string")).first().text
    assert text.split("\n\n")[1:] == ["kept 0", "kept 1", "kept 2", "kept 3"]


def test_deep_unclosed_and_long_markup(spark):
    pages = {1: "<div>" * 5000 + "deep" + "</div>" * 5000, 2: "before " + "<a " * 350_000, 3: "<p class=it's>one</p><p title='a > b'>two</p>", 4: "<i>" * 100_000 + "x" + "</u>" * 100_000}
    table = spark.createDataFrame([(i, None, h, "clash") for i, h in pages.items()], "page_id long, url string, html string, host string")
    assert {r.page_id: r.text for r in main_texts(table).collect()} == {1: "deep", 2: "before", 3: "one\n\ntwo", 4: "x"}


def test_repeated_paragraphs_of_articles_stay(spark):
    pages = [(i, f"https://a.example/{i}", f"<article><p>own text {i}</p><p>more own text {i}</p><p>All rights reserved.</p></article>") for i in range(30)]
    found = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert all(r.text.endswith("All rights reserved.") for r in found.collect())


def test_nearest_vectors_of_any_length(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(60, 16)) * np.repeat([1e-170, 1e20, 1e140], 20)[:, None]
    found = nearest_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>"), "vec_id % 20 = 0", 5).collect()
    for q in (0, 20, 40):
        score = (values * values[q]).sum(1)
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [i for i in np.lexsort((np.arange(60), -score)).tolist() if i != q][:5]
