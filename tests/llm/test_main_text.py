import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termweave.llm import queries
from termweave.llm.main_text import extract_main_text, extract_article_text
from tests.llm.samples import read_sample_rows, table
from tests.support import assert_same_rows, sample_dir

# Synthetic test pages.
SENTENCE = " It runs on past the mill and the old bridge."
PARAGRAPHS = [f"Paragraph {i} tells of the river.{SENTENCE * 5}" for i in range(4)]
PARAGRAPHS.insert(2, "Yes.")
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS_HTML = "".join(f'<a href="/{i}">Section number {i}</a> ' for i in range(12))
COMMENTS_HTML = (
    "<p>I read all of this and have a great deal to say about it, at more length than the author.</p>"
    * 30
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><header><h1>Title</h1></header>{BODY_HTML}
        <aside>Read also</aside><div class="adSlot">Buy now</div><form><label>Mail</label><input></form></article>
        <section id="comments"><article>{COMMENTS_HTML}</article></section></main><footer>Imprint</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookie-bar">We use cookies.</div><div class="post">
        <h1>Title</h1>{BODY_HTML}</div><div class="sidebar"><p>About us and our long history.</p></div></div>""",
    "unnamed": f"""<div>{LINKS_HTML}</div><div>We store a few small files on your computer.</div>
        <div><div><h1>Title</h1><div>{BODY_HTML}<div>{LINKS_HTML}</div></div></div><div>{LINKS_HTML}</div></div><div>Imprint</div>""",
    "table": f"<table><tr><td>{LINKS_HTML}<td><h1>Title</h1>{'<br><br>'.join(PARAGRAPHS)}<tr><td>Imprint {LINKS_HTML}</table>",
    "split": f"""<div>{LINKS_HTML}</div><div><div><h1>Title</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div><div>{LINKS_HTML}</div>
        </div><div>Buy now</div><div><div>{"".join(f"<p>{paragraph}" for paragraph in PARAGRAPHS[2:])}</div>
        <div>{LINKS_HTML}</div></div>""",
    "sections": f"""<div>{LINKS_HTML}</div><main><h1>Title</h1><section><p>{"<p>".join(PARAGRAPHS[:2])}</section>
        <section><p>{PARAGRAPHS[2]}</section><section><p>{"<p>".join(PARAGRAPHS[3:])}</section></main>""",
    "meaningless names": f"""<div class="x1">{LINKS_HTML}</div><div class="x2">{SENTENCE * 9}</div>
        <div class="x3"><h1>Title</h1>{BODY_HTML}</div><div class="x4"><p>{SENTENCE * 7}<p>{SENTENCE * 7}</div>""",
    "unmarked comments": f"<div>{LINKS_HTML}</div><article><h1>Title</h1>{BODY_HTML}</article><div>{COMMENTS_HTML * 3}</div>",
    "nothing marked": f'<div>{LINKS_HTML}</div><div id="a"><h1>Title</h1>{BODY_HTML}</div><div id="b">{COMMENTS_HTML * 3}</div>',
    "in a form": f"<form><ul><li>{LINKS_HTML}</ul><div><h1>Title</h1>{BODY_HTML}<p hidden>Secret</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Site</title><script>a = '</div><p>code'</script></head><body>{LAYOUTS[layout]}"
    assert extract_article_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_handles_block_elements_entities_and_whitespace():
    page = '<article><p> a<b>b</b>\n\t<a href="x">c</a> &amp;lt; &#233;<!-- d --><ul><li>e<li> <li>f</ul>g</article>'
    assert extract_article_text(page) == "ab c &lt; é\ne\nf\ng"


@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- &# x <p> <h1> <div> <article> </div> <nav> <td>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_article_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "plain": "plain",
        f"<nav>{LINKS_HTML}</nav>": "",
        "<div>" * 20_000 + "deep": "deep",
    }
    cases |= {
        "<p>long " * 20_000: "\n".join(["long"] * 20_000),
        f"a &#{'9' * 5000};": "a \ufffd",
    }
    pages = table(
        spark,
        [(None, page, 1) for page in cases] * 2,
        "page_id long, html string, text int",
    )
    assert_same_rows(extract_main_text(pages).drop("page_id"), [*cases.items()] * 2)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_on_sample_data(spark):
    expected = []
    for page in read_sample_rows("pages", "sf0.1"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.html_extraction(spark, sample_dir("sf0.1")), expected)
