"""Tests for main text extraction on synthetic pages with seen and unseen layouts."""

from collections import Counter

import pytest

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import rows
from tillwise.distributed.constants import literal_table
from tillwise.llm import main_text

MENU = "".join(f'<li><a href="/{n}">{generate_text(1, n)}</a>' for n in range(6))

LAYOUTS = [
    """<head><title>T</title><script>var t="</p>"</script></head><nav><ul>{menu}</ul></nav>
    <!-- x --><div class="ad">{aside}</div><article>{story}</article><footer>{aside}</footer>""",
    """<header><h1>Site</h1>{aside}</header><main><article>{story}<aside><p>{long}</aside></article>
    <section id="comments"><h2>Replies</h2><article><p>{long}</article></section></main>""",
    """<div class="page has-sidebar"><div id="topMenu"><ul>{menu}</ul></div><div class="post-body">
    {story}<div class="share">{aside}</div></div><div class="sidebar"><p>{long}</div></div>""",
    """<div><ul>{menu}</ul></div><div><div>{story}</div><div><p>{aside}</p></div></div>
    <form><label>{aside}</label><input></form><div>{aside}</div>""",
    """<table><tr><td><ul>{menu}</ul><td>{story}<tr><td>{aside}</table>""",
    """<form><div class="cookie-notice"><p>{long}</div><div role="main">{story}
    <p hidden>{aside}</p><ul>{menu}</ul></div></form>""",
    """<div><ul>{menu}</ul></div><div>{boxed}</div><div>{aside}</div>""",
    """<div>{story}</div><div><article><p>{aside}</article><article><p>{aside}</article></div>""",
    """<div id="header"><h1>Site</h1></div><div class="entry">{headed}</div><div>{aside}</div>""",
    """<div><ul>{menu}</ul></div><div>{story}</div><div><h3>Mail</h3><p>{long}<p>{aside}</div>""",
]


def page(layout: str, seed: object) -> tuple[str, list[str]]:
    """Return the HTML of a synthetic page and the text of each content block."""
    headline, *paragraphs = blocks = [
        generate_text(n, (seed, n)) for n in (5, 40, 2, 60, 25)
    ]
    article = f"<h1>{headline}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
    with_divs = article.replace("<p>", "<div><div>").replace("</p>", "</div></div>")
    with_header = "<header>" + article.replace(
        "</h1>", "</h1><p>By someone</p></header>"
    )
    boilerplate = {
        "menu": MENU,
        "aside": generate_text(12, seed),
        "long": generate_text(300, 1),
    }
    return (
        layout.format(
            story=article, boxed=with_divs, headed=with_header, **boilerplate
        ),
        blocks,
    )


def pages(spark, records):
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(literal_table(spark, records, schema))


def extract_texts(spark, model, htmls) -> list[str]:
    pages_df = pages(spark, [(n, "u", html) for n, html in enumerate(htmls)])
    result_df = main_text.extract_main_text(pages_df, model)
    return [row.text for row in result_df.orderBy("page_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    train_df = pages(
        spark, [(n, None, page(LAYOUTS[0], n)[0]) for n in range(300)] + [(None,) * 3]
    )
    return main_text.train_content_model(main_text.sample_landmark_examples(train_df))


def test_extracts_text_from_held_out_pages_in_all_layouts(spark, model):
    htmls, blocks = zip(*(page(layout, "unseen") for layout in LAYOUTS))
    assert extract_texts(spark, model, htmls) == [
        " ".join(page_blocks) for page_blocks in blocks
    ]


def test_samples_examples_only_from_pages_with_content_landmarks(spark):
    htmls, blocks = zip(*(page(layout, "labelled") for layout in LAYOUTS))
    examples_df = main_text.sample_landmark_examples(
        pages(spark, [(1, "u", html) for html in htmls])
    )
    assert sorted(rows(examples_df)) == sorted(zip(htmls[:2], blocks))


def test_model_learns_to_exclude_headlines_from_labels(spark):
    examples = [
        (html, blocks[1:]) for html, blocks in (page(LAYOUTS[0], n) for n in range(50))
    ]
    labelled_df = literal_table(spark, examples, "html string, blocks array<string>")
    model = main_text.train_content_model(labelled_df, prior_variance=10, steps=100)
    html, blocks = page(LAYOUTS[0], "unseen")
    assert extract_texts(spark, model, [html]) == [" ".join(blocks[1:])]


def test_handles_markup_character_references_and_whitespace(spark, model):
    cases = {
        "<p>a<b>b</b>c <i>d</i> <i>e</i><br>f\n\t g</p><p>h": "abc d e f g h",
        "<p><b>left open<br><p>R&amp;D &lt;b&gt; &am": "left open R&D <b> &am",
        f"&#x1F600;&#{'0' * 5000}233;&#{'9' * 5000};": "😀é\ufffd",
        "<p>one <span class='ad'>BUY</span>two</p></span></div>tail": "one two tail",
        "<p>1 < 2<![if x]><![odd[ y ]]></p><style>p{}</style><ul><li>a<li>b</ul>": "1 < 2 a b",
        '<p>see <a href="/x" title="a>b">this link</a>.</p>': "see this link.",
    }
    htmls = [f"<body><article>{fragment}</article></body>" for fragment in cases]
    assert extract_texts(spark, model, htmls) == list(cases.values())


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(spark, model):
    paragraphs = [generate_text(10, n) for n in range(5000)]
    cases = [
        ((None, None, None), ""),
        ((1, "u", ""), ""),
        ((1, "u", "just words"), "just words"),
        ((1, "u", "just words"), "just words"),
        ((2, "u", f"<nav><ul>{MENU}</ul></nav><script>x"), ""),
        ((3, "u", "<article><p>" + "<p>".join(paragraphs)), " ".join(paragraphs)),
        ((4, "u", "<article>" + "<div>" * 3000 + "far down"), "far down"),
    ]
    result_df = main_text.extract_main_text(
        pages(spark, [record for record, _ in cases]), model
    )
    assert Counter(rows(result_df)) == Counter(
        (*record[:2], text) for record, text in cases
    )
