"""Tests for HTML block parsing, the LSTM, and text extraction on hand-written, held-out pages."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentmart.llm.html_blocks import vectorize_blocks, extract_leaf_blocks
from rentmart.llm.html_extraction import (
    extract_main_texts,
    train_block_labeller,
    with_main_text,
)
from rentmart.llm.lstm import SequenceLabeller, train_labeller
from rentmart.llm.page_layouts import generate_synthetic_page
from rentmart.operators.frames import create_literal_df
from tests.llm.corpora import prose
from tests.support.comparison import collect_sorted_rows

ARTICLE_LINES = [
    "Harbour reopens after the storm",
    "The harbour opened again on Monday, three days after waves broke through the northern wall"
    " and sank two fishing boats at their moorings.",
    "Engineers said that repairs would go on until spring. Ferries will use the old pier meanwhile,"
    " and passengers are asked to come half an hour early.",
    "Nobody was hurt.",
    "The council meets next week to decide how the work is to be paid for, and whether the wall"
    " should be raised by another metre.",
]
BODY = f"<h1>{ARTICLE_LINES[0]}</h1>" + "".join(
    f"<p>{line}</p>" for line in ARTICLE_LINES[1:]
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{n}</a>' for n in ("Home", "News", "Sport"))
    + "</ul>"
)
READER_COMMENT = "I was there on Monday and the queue for the ferry went all the way round the square."
PAGES = {
    "semantic": f"""<header><p>The Daily Tide</p><nav>{LINKS}</nav></header>
        <div class="cookie-banner">This site stores cookies to measure its audience.</div>
        <main><article>{BODY}<section id="comments"><h2>Readers say</h2><p>{READER_COMMENT}</p></section>
        </article><aside><p>{READER_COMMENT}</p></aside></main>
        <form><label>Your address</label><input><button>Send</button></form>
        <footer>&copy; The Daily Tide</footer>""",
    "class names": f"""<div id="topMenu">{LINKS}</div><div class="wrap"><div class="sidebar">
        <p>{READER_COMMENT}</p></div><div class="post">{BODY}<div class="ad-slot">Boats for sale, cheap.
        </div></div><div class="comment"><p>{READER_COMMENT}</p></div></div><div id="foot">Imprint</div>""",
    "no hints": f"""<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{BODY}</div>
        <div class="x4"><h3>More</h3>{LINKS}</div></div><div class="x5">&copy; Tide 2024</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; The Daily Tide</table>",
    "nothing else": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark, sample_store):
    return train_block_labeller(spark.read.parquet(f"{sample_store}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a<b>b</b> &amp;\n c&nbsp;&#233;<br>d<p>e", ["ab & c é", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><!-- <p>c --><style>s</style>a',
            ["a"],
        ),
        ('<p title="a>b">1 < 2 &lt;i&gt;</p>', ["1 < 2 <i>"]),
        (
            "<p>a <span hidden>b</span>c<svg><text>d</text></svg> <svg/>e<button>f</button>",
            ["a c e"],
        ),
        ('<div style="display: none"><p>a</p></div>b</i></div></div>c', ["b", "c"]),
        ("a<![bad[ b>c &#" + "9" * 5000 + "; <p", ["ac \ufffd"]),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, ["deep"]),
    ],
    ids=range(7),
)
def test_extracts_leaf_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&;#! -a1\n", "p", "script", "svg", "li", " hidden"])
    )
)
def test_arbitrary_markup_produces_finite_vectors(fragments):
    assert np.isfinite(
        vectorize_blocks([extract_leaf_blocks("".join(fragments))])
    ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = SequenceLabeller.untrained(3, 2, rng).weights
    model = SequenceLabeller(
        {name: values.astype(float) for name, values in weights.items()}
    )
    vectors = rng.normal(size=(8, 3))
    lengths = [2, 0, 5, 1]
    labels = rng.integers(2, size=8)

    def compute_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * model.log_odds(vectors, lengths)
        ).mean()

    for name, gradient in model.gradients(vectors, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_labeller_uses_bidirectional_context():
    rng = np.random.default_rng(1)

    def make_example() -> tuple[np.ndarray, np.ndarray]:
        vectors = np.zeros((rng.integers(3, 9), 1), np.float32)
        vectors[[0, -1], 0] = rng.choice([-1, 1], 2)
        return vectors, np.full(len(vectors), vectors.sum() > 1, np.float32)

    model = train_labeller([make_example() for _ in range(200)], updates=150, width=8)
    for vectors, labels in (make_example() for _ in range(30)):
        assert ((model.log_odds(vectors, [len(vectors)]) > 0) == labels).all()


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(labeller, layout):
    assert extract_main_texts([PAGES[layout]], labeller) == ["\n".join(ARTICLE_LINES)]


def test_accuracy_on_unseen_layouts_and_vocabulary(labeller):
    rng = Random(4)
    pages, labels = zip(
        *(generate_synthetic_page(prose(n, 300).split(), rng) for n in range(300))
    )
    predictions = labeller.log_odds(vectorize_blocks(pages), list(map(len, pages))) > 0
    assert np.mean(predictions == np.concatenate(labels)) > 0.98


def test_handles_edge_case_pages(spark, labeller):
    long_page = f"<nav>{LINKS}</nav><article>{f'<p>{ARTICLE_LINES[1]}' * 5000}</article><footer>End</footer>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, BODY),
        (4, BODY),
        (None, long_page),
    ]
    pages = create_literal_df(spark, rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    assert collect_sorted_rows(with_main_text(pages, labeller), "page_id", "text") == [
        (None, "\n".join([ARTICLE_LINES[1]] * 5000)),
        *((n, "") for n in (1, 2, 3)),
        *[(4, "\n".join(ARTICLE_LINES))] * 2,
    ]


def test_handles_empty_input(spark):
    pages = create_literal_df(spark, [], "page_id long, html string, seed string")
    assert with_main_text(
        pages, train_block_labeller(pages, layouts=20, updates=2)
    ).isEmpty()
