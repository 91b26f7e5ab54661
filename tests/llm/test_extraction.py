"""Tests for main-text extraction, using synthetic pages and text."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.errors import EmptyInputError
from flowwarden.llm.crf import ChainCrf, Sequences
from flowwarden.llm.extraction import MAX_TRAINING_PAGES, MainTextExtractor
from flowwarden.llm.page_blocks import Page
from flowwarden.llm.page_features import describe
from flowwarden.llm.page_layouts import generate_synthetic_pages
from flowwarden.runtime import create_local_df
from tests.llm.support import (
    sort_rows,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

TITLE = "Harbour reopens"
FIRST = f"{prose(1, 40)}."
SECOND = f"{prose(2, 25)}."
BOILERPLATE_TEXT = f"{prose(3, 35)}."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
HTML_FRAGMENTS = [
    " ",
    *'< > </ <!-- = " x p h1 a td li div form article svg br class=ad hidden'.split(),
]
LAYOUTS = {
    "landmarks": f"""<header><h1>The Daily Post</h1><p>{BOILERPLATE_TEXT}</p><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}
        </article><section id="comments"><h2>2 replies</h2><article><p>{BOILERPLATE_TEXT * 9}</p></article></section></main>
        <aside><p>{BOILERPLATE_TEXT}</p></aside><form><p>{BOILERPLATE_TEXT}</p><input></form><footer><p>{BOILERPLATE_TEXT}</p></footer>""",
    "class names": f"""<div class="cookieBar">{BOILERPLATE_TEXT}</div><div id="top-menu">{MENU_HTML}</div><div class="has-sidebar">
        <div class="post-body">{ARTICLE_HTML}</div><div class="sidebar-content"><p>{BOILERPLATE_TEXT}</p></div></div>
        <div class="commentlist"><div class="comment-text"><p>{BOILERPLATE_TEXT}</p></div></div>
        <div id="foot">{BOILERPLATE_TEXT}</div>""",
    "clutter inside the article": f"""<article><header><h1>{TITLE}</h1><p class="byline">By A. Writer</p></header>
        <p>{FIRST}<div class="ad-slot"><p>{BOILERPLATE_TEXT}</p></div><p>Yes.<aside>{BOILERPLATE_TEXT}</aside><p>{SECOND}
        <div class="share">{MENU_HTML}</div><footer>{BOILERPLATE_TEXT}</footer><div class="comments"><p>{BOILERPLATE_TEXT}</div></article>""",
    "no hints": f"""<div class="a1">{MENU_HTML}</div><div class="b2">{BOILERPLATE_TEXT}</div><div class="c3">{ARTICLE_HTML}</div>
        <div class="d4"><div><p>{BOILERPLATE_TEXT}</p></div><div><p>{BOILERPLATE_TEXT}</p></div></div><div>&copy; The Daily Post</div>""",
    "table in a form": f"""<form><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; The Daily Post</table></form>""",
    "flat": f"<div>{MENU_HTML}</div>{ARTICLE_HTML}<footer>{BOILERPLATE_TEXT}</footer>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.from_layouts(spark)


def pages(spark, pairs):
    rows = [(*pair, "mine") for pair in pairs]
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id string, html string, text string")
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<P>a\n <B>b</B>c&nbsp;&lt;i&gt; &amp;amp; &#233;&#x41;&copy 1 < 2",
            ["a bc <i> &amp; éA© 1 < 2"],
        ),
        (
            '<script>x="<p>"</script><style>p{}</style><!-- <p>no --><a title="a>b">yes</a><![CDATA[x]]>',
            ["yes"],
        ),
        (
            "<p><b>one<br><p>two<br>three<br> <br>four</p>five<hr>six",
            ["one", "two three", "four", "five", "six"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div></span>e", ["a", "b", "c", "d", "e"]),
        (
            'a<span hidden><span>x</span>x</span>b<svg/>c<div style="display: none"><p>x</div>d',
            ["abc", "d"],
        ),
        ("<div><button>x</div>kept<p>cut <a href=", ["kept", "cut"]),
        (f"&#{'9' * 5_000};<script>never closed", ["\ufffd"]),
    ],
    ids=range(7),
)
def test_parses_html_into_text_blocks(markup, expected):
    assert [block.text for block in Page(markup).blocks] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extracts_features_from_malformed_html(fragments):
    page = Page(
        "".join(fragments)
        + "".join(
            f"<{start_tag}>t</{end_tag}>"
            for start_tag, end_tag in zip(fragments, reversed(fragments))
        )
    )
    assert len(describe([page]).features) == len(page.blocks)


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    model = ChainCrf(n_features=3, n_step_kinds=2)
    model.weights[:], model.transitions[:] = rng.normal(size=3), rng.normal(
        size=(2, 2, 2)
    )
    sequences = Sequences(
        rng.normal(size=(9, 3)), rng.integers(2, size=9), np.array([0, 5, 5, 6, 9])
    )
    transition_indices = np.array([1, 2, 3, 4, 7, 8])
    labellings = np.array(list(product((0, 1), repeat=9)))

    def compute_scores():
        transition_scores = model.transitions[
            sequences.steps[transition_indices],
            labellings[:, transition_indices - 1],
            labellings[:, transition_indices],
        ]
        return labellings @ sequences.features @ model.weights + transition_scores.sum(
            axis=1
        )

    assert (
        model.decode(sequences).tolist()
        == labellings[compute_scores().argmax()].tolist()
    )
    for parameter, gradient in zip(
        (model.weights, model.transitions), model.gradients(sequences, labellings[77])
    ):
        perturbation = rng.normal(0, 1e-7, parameter.shape)
        loss_before = np.logaddexp.reduce(compute_scores()) - compute_scores()[77]
        parameter += perturbation
        loss_delta = (
            np.logaddexp.reduce(compute_scores()) - compute_scores()[77] - loss_before
        )
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


def test_extracts_main_text_from_handwritten_layouts(spark, extractor):
    extracted_df = extractor.extract(
        pages(
            spark,
            [(name, f"<title>{TITLE}</title>{body}") for name, body in LAYOUTS.items()],
        )
    )
    assert dict(collect_sorted_rows(extracted_df, "page_id", "text")) == dict.fromkeys(
        LAYOUTS, f"{TITLE}\n{FIRST}\nYes.\n{SECOND}"
    )


def test_f1_score_on_held_out_synthetic_pages(spark, extractor):
    held_out_df = generate_synthetic_pages(spark, MAX_TRAINING_PAGES + 400).exceptAll(
        generate_synthetic_pages(spark, MAX_TRAINING_PAGES)
    )
    line_sets = [
        (set(row.text.split("\n")), set(row.main_text.split("\n")))
        for row in extractor.extract(held_out_df).collect()
    ]
    true_positives = sum(len(predicted & expected) for predicted, expected in line_sets)
    assert (
        2
        * true_positives
        / sum(len(predicted) + len(expected) for predicted, expected in line_sets)
        > 0.97
    )


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [f"{prose(seed, 12)} 😀." for seed in range(5_000)]
    long_html = f"<article><p>{'<p>'.join(paragraphs)}"
    nested_html = f"<article>{'<div>' * 20_000}{FIRST}"
    cases = [
        ("a", None, ""),
        ("b", "", ""),
        ("c", f"<nav>{MENU_HTML}</nav>", ""),
        (None, long_html, "\n".join(paragraphs)),
    ]
    cases += [("d", nested_html, FIRST), ("d", nested_html, FIRST), ("e", FIRST, FIRST)]
    extracted_df = extractor.extract(pages(spark, [case[:2] for case in cases]))
    assert collect_sorted_rows(extracted_df, "page_id", "text", "n_chars") == sort_rows(
        (page_id, text, len(text)) for page_id, _, text in cases
    )
    assert extractor.extract(pages(spark, [])).isEmpty()


def test_fit_learns_main_text_from_custom_labels(spark):
    rows = [
        (
            f"<article><p>{prose(n, 9)}</article><aside>{prose(-n, 7)}</aside>",
            prose(-n, 7),
        )
        for n in range(1, 20)
    ]
    labelled_df = create_local_df(
        spark, [*rows, (None, None)], "html string, main_text string"
    )
    assert all(
        row.text == (row.main_text or "")
        for row in MainTextExtractor.fit(labelled_df).extract(labelled_df).collect()
    )
    with pytest.raises(EmptyInputError):
        MainTextExtractor.fit(labelled_df.where("html IS NULL"))
