"""Test HTML block parsing, network gradients and accuracy on held-out pages. All pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from courtline.llm.html_extraction import extract_main_text, train_block_labeller
from courtline.llm.html_extraction.blocks import BlockParser
from courtline.llm.html_extraction.features import vectorize_blocks
from courtline.llm.html_extraction.job import iter_main_texts
from courtline.llm.html_extraction.labeller import BlockLabeller
from courtline.llm.html_extraction.training import generate_synthetic_pages
from courtline.llm.queries import main_texts, read_corpus_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    create_multi_file_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
TITLE, FIRST, SECOND, REMARK = generate_text("title", 6), *(
    generate_text(seed, 60) + "." for seed in ("first", "second", "remark")
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{page}">{generate_text(page, 2)}</a>' for page in range(5)
    )
    + "</ul>"
)
LAYOUTS = {
    "landmarks": f"""<body><header><h1>Daily</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>3 comments</h2><article><p>{REMARK}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><footer><p>{REMARK}</p></footer>""",
    "class names": f"""<body class="single has-sidebar"><div class="cookieBar">{REMARK}</div>
        <div id="top-menu">{LINKS_HTML}</div>
        <div class="wrap with-sidebar"><div class="entry-content">{ARTICLE_HTML}</div><div class="sidebar">{REMARK}</div></div>
        <div class="comment-list"><div class="comment"><p>{REMARK}</p></div></div><div class="site-footer">Bye</div>""",
    "meaningless names": f"""<body><div class="x1">{LINKS_HTML}</div><div class="q7">{ARTICLE_HTML}</div>
        <div class="k2"><h3>More</h3>{LINKS_HTML}</div><div class="z9">&copy; 2020 {generate_text("owner", 3)}</div>""",
    "table": f"<body><table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; 2020 <a href=/>{generate_text('owner', 2)}</a></table>",
    "intruders": f"""<body><nav>{LINKS_HTML}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST}
        <div class="ad">{REMARK}</div><p>Short.<form><label>Mail</label><input><button>Go</button></form>
        <aside>{REMARK}</aside><p>{SECOND}</article>""",
    "page-wide form": f"""<body><form id="page" method="post"><div id="menu">{LINKS_HTML}</div>
        <div id="content">{ARTICLE_HTML}</div><div id="footer">{generate_text("owner", 5)}</div></form>""",
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir) -> BlockLabeller:
    return train_block_labeller(read_corpus_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a <b>b</b>c<br>d\n\t e</p><P>f &amp;lt; &#233;&nbsp;g<br> <br/>h",
            ["a bc d e", "f &lt; é g", "h"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2</p>',
            ["1 < 2"],
        ),
        (
            '<p>a<span hidden><span>b</span>c</span>d<svg/>e<svg><text>f</text></svg><div style="display:none">g</div>',
            ["ade"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</div></div></b>e<script>never closed",
            ["a", "b", "c", "d", "e"],
        ),
        ("a&#" + "9" * 5000 + ";<!-- never closed", ["a�"]),
        ("<div>" * 50_000 + "deep" + '<a x="' * 50_000, ["deep"]),
    ],
    ids=["inline", "raw", "hidden", "unbalanced", "reference", "deep"],
)
def test_parses_blocks_from_malformed_html(page, expected):
    assert [block.text for block in BlockParser().blocks(page)] == expected


def _tiny_network() -> tuple[BlockLabeller, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float)
        for name, values in BlockLabeller.untrained(5, 3, rng).weights.items()
    }
    return BlockLabeller(weights), rng.normal(size=(10, 5)), np.array([3, 0, 6, 1])


def test_gradients_match_finite_differences():
    network, vectors, lengths = _tiny_network()
    labels = np.arange(10) % 2
    loss, gradients = network.loss_and_gradients(vectors, lengths, labels)
    for name, values in network.weights.items():
        for idx in np.ndindex(values.shape):
            values[idx] += 1e-7
            numerical_gradient = (
                network.loss_and_gradients(vectors, lengths, labels)[0] - loss
            ) / 1e-7
            values[idx] -= 1e-7
            assert numerical_gradient == pytest.approx(gradients[name][idx], abs=1e-6)


def test_block_affects_all_hidden_states_of_its_own_page_only():
    network, vectors, lengths = _tiny_network()
    before = network._states(network.embed(vectors), lengths)
    vectors[5] += 1
    changed = (network._states(network.embed(vectors), lengths) != before).any(
        axis=(0, 2)
    )
    assert changed.tolist() == [False] * 3 + [True] * 6 + [False]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert list(iter_main_texts([LAYOUTS[layout]], labeller)) == [
        f"{TITLE}\n{FIRST}\nShort.\n{SECOND}"
    ]


def test_accuracy_on_held_out_layouts_with_different_vocabulary(labeller):
    pages, labels = zip(
        *generate_synthetic_pages(
            generate_text("other words", 5000).split(), 300, seed=99
        )
    )
    vectors = vectorize_blocks([block for blocks in pages for block in blocks])
    predictions = labeller.is_content(
        labeller.embed(vectors), np.array([len(blocks) for blocks in pages])
    )
    assert np.mean(predictions == np.concatenate(labels)) > 0.985


def test_extracts_exact_article_text_from_held_out_sample_pages(
    spark, labeller, larger_dir
):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    rows = extract_main_text(
        read_corpus_table(spark, larger_dir, "pages"), labeller
    ).collect()
    assert [row.text for row in rows] == [extract_article(row.html) for row in rows]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_handles_edge_cases_and_conflicting_columns(spark, labeller):
    long_text = generate_text("long", 150_000, per_line=15)
    cases = [
        *[
            (page, "")
            for page in (None, "", " \n", "<html></html>", f"<nav>{LINKS_HTML}</nav>")
        ],
        *[("<article><p>😀 &lt;漢字&gt;</article>", "😀 <漢字>")] * 2,
        (FIRST, FIRST),
        (
            f"<nav>{LINKS_HTML}</nav><article><p>"
            + long_text.replace("\n", "<p>")
            + "</article><footer>Bye</footer>",
            long_text,
        ),
    ]
    pages = with_conflicting_columns(
        create_multi_file_table(
            spark, [(None, None, page) for page, _ in cases], PAGES_SCHEMA
        ),
        "text",
        "n_chars",
    )
    extracted = extract_main_text(pages, labeller)
    assert_same_rows(
        extracted.select("html", "text", "n_chars"),
        [(page, text, len(text)) for page, text in cases],
    )
    assert_conflicting_columns_preserved(extracted)


def test_training_succeeds_on_empty_table(spark, tmp_path):
    create_multi_file_table(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert main_texts(spark, str(tmp_path)).isEmpty()
