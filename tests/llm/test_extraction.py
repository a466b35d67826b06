"""Tests for main text extraction, using synthetic pages written separately from the training set."""

from itertools import product

import numpy as np
import pytest

from kioskflow.llm.extraction.dom import parse
from kioskflow.llm.extraction.features import extract_features
from kioskflow.llm.extraction.forest import Forest
from kioskflow.llm.extraction.layouts import generate_labelled_pages
from kioskflow.llm.extraction.main_text import WEIGHT_PENALTY, ContentModel
from tests.llm.corpus import (
    create_df,
    has_passthrough_columns,
    collect_dicts,
    add_conflicting_columns,
)
from tests.llm.written_pages import DEV_PAGES, HELD_OUT_PAGES, unmarked

FIRST_PARAGRAPH = "The ferry was late again on Monday, and the queue reached as far as the old customs house."
SECOND_PARAGRAPH = "Its owners blame the silt. The board, which last dredged in spring, blames the owners."
COMMENT_TEXT = (
    "I waited for three hours and nobody told us anything at all, which annoys me most."
)
NAV_LINKS = '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport</a>'
ARTICLE_HTML = f"<h1>Ferry late</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Coast Post</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE_HTML}
        <section id="comments"><h2>Comments</h2><article><p>{COMMENT_TEXT}</p></article></section>
        </article><aside><p>{COMMENT_TEXT}</p></aside></main>
        <footer><p>All rights reserved.</p></footer>""",
    "named boxes": f"""<div class="cookieBanner">We use cookies to improve this site.</div>
        <div id="page"><div class="topMenu">{NAV_LINKS}</div><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">Cheap boats, today only.</div></div>
        <div class="comments">{f'<div class="comment"><p>{COMMENT_TEXT}</p></div>' * 300}</div>
        <form><p>Leave a reply below.</p><textarea>Your words</textarea></form></div>""",
    "nameless boxes": f"""<div class="x1">{NAV_LINKS}</div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h3>Most read</h3><ul><li><a href="/a">Storm closes the coast road</a>
        <li><a href="/b">New pier opens</a></ul></div></div><div class="x5">© Coast Post</div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td class=footer>© Coast Post</table>",
    "title in a header": f"""<nav>{NAV_LINKS}</nav><article><header><h1>Ferry late</h1></header>
        <div class="entry-content"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>
        <footer>Filed under {NAV_LINKS}</footer>""",
    "all in one form": f"""<form id="page"><header>{NAV_LINKS}</header><main><article>{ARTICLE_HTML}</article>
        </main><footer>© Coast Post</footer></form>""",
    "all in one named form": f"""<form id="siteForm"><header>{NAV_LINKS}</header><article>{ARTICLE_HTML}
        </article><footer>© Coast Post</footer></form>""",
    "advert as a paragraph": f"""<nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}
        <p class="advert">Cheap boats for the whole family, at the old pier, today only.</p>""",
    "menu with teasers": f"<article>{ARTICLE_HTML}</article><nav>{NAV_LINKS}{f'<p>{COMMENT_TEXT}</p>' * 6}</nav>",
    "article about legal matters": f"""<nav>{NAV_LINKS}</nav><article class="post category-legal">
        {ARTICLE_HTML}</article><footer>© Coast Post</footer>""",
    "paragraphs in a styled box": f"""<nav>{NAV_LINKS}</nav><article><h1>Ferry late</h1>
        <div class="margin-top"><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div></article>""",
    "body with two names": f"""<nav>{NAV_LINKS}</nav><article><h1>Ferry late</h1>
        <div class="article-body paywall"><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div></article>""",
    "long sidebar": f"<article>{ARTICLE_HTML}</article><aside>{f'<p>{COMMENT_TEXT}</p>' * 20}</aside>",
    "adverts in and between lines": f"""<article><h1>Ferry late</h1>
        <p>{FIRST_PARAGRAPH} <span class="advert">Cheap boats, today only.</span></p>
        <ins class="ad">Oars at half price.</ins><p>{SECOND_PARAGRAPH}</p></article>""",
    "custom element": f"<article>{ARTICLE_HTML}<amp-ad><div>Cheap boats today.</div></amp-ad></article>",
    "names in German": f"""<div class="inhalt">{ARTICLE_HTML}</div>
        <div class="kommentare"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div>""",
}


@pytest.fixture(scope="module")
def model() -> ContentModel:
    return ContentModel.for_common_layouts()


def enumerate_log_probs(
    parents: np.ndarray, potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every state assignment and its normalised log probability."""
    states = np.array(list(product((0, 1), repeat=len(parents))))
    parent_states = np.where(parents < 0, 1, states[:, parents])
    scores = potentials[np.arange(len(parents)), parent_states, states].sum(axis=1)
    return states, scores - np.logaddexp.reduce(scores)


def test_sum_product_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, 4, -1, 6])
    depths = np.array([0, 1, 2, 2, 1, 2, 0, 1])
    potentials = np.random.default_rng(0).normal(0, 2, (8, 2, 2))
    states, log_probs = enumerate_log_probs(parents, potentials)
    beliefs = Forest(parents, depths).sum_product(potentials)
    assert beliefs.on == pytest.approx(np.exp(log_probs) @ states)
    assert beliefs.pairs[3, 0, 1] == pytest.approx(
        np.exp(log_probs) @ (states[:, 1] < states[:, 3])
    )


def test_gradient_matches_finite_difference():
    pages = extract_features(
        [parse("<nav><a>Home</a></nav><div><p>One.</p><p>Two more.</p></div>")]
    )
    labels = np.array([1, 0, 0, 1, 1, 1, 1, 1], bool)
    rng = np.random.default_rng(0)
    num_features = pages.features.shape[1]
    shapes = (num_features, 3), (num_features, 4), (4, 3)
    weights, directions = zip(*(rng.normal(0, 0.3, (2, *shape)) for shape in shapes))

    def compute_loss(step: float) -> float:
        perturbed = [
            weight + step * direction for weight, direction in zip(weights, directions)
        ]
        states, log_probs = enumerate_log_probs(
            pages.forest.parents, ContentModel(*perturbed).potentials(pages)
        )
        penalty = WEIGHT_PENALTY * sum((weight**2).sum() for weight in perturbed) / 2
        return penalty - log_probs[(states == labels).all(axis=1)].item()

    gradients = ContentModel(*weights).gradients(pages, labels)
    derivative = sum(
        (gradient * direction).sum()
        for gradient, direction in zip(gradients, directions)
    )
    assert derivative == pytest.approx(
        (compute_loss(1e-5) - compute_loss(-1e-5)) / 2e-5
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;\n b&#33;<b>c</b>d<br>e&nbsp; <p>f", ["a & b!cd e", "f"]),
        ("<div>a<p>b</p>c<hr>d</div></span></p>e", ["a", "b", "c", "d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- b -->c',
            ["ac"],
        ),
        ('<p hidden>a<p style="display: none">b<p>c<button>d</button><svg/>e', ["ce"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>&lt;p&gt;", ["a", "b", "c", "<p>"]),
        ("a < b <![odd[ c ]]> <p", ["a < b"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert model.main_texts([LAYOUTS[layout]]) == [
        f"Ferry late\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("slug", ["discussion", "related-work", "side-effects"])
def test_keeps_article_section_with_boilerplate_like_id(model, slug):
    section = f'<section id="{slug}"><h2>More</h2><p>{COMMENT_TEXT}</p></section>'
    page = f"<nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}{section}</article><footer>© Coast Post</footer>"
    assert model.main_texts([page]) == [
        "\n\n".join(
            ["Ferry late", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "More", COMMENT_TEXT]
        )
    ]


def test_keeps_link_list_between_paragraphs(model):
    link_list = (
        '<ul><li><a href="/a">The timetable</a><li><a href="/b">The report</a></ul>'
    )
    page = f"<nav>{NAV_LINKS}</nav><article><h1>Late</h1><p>{FIRST_PARAGRAPH}</p>{link_list}<p>{SECOND_PARAGRAPH}</p>"
    blocks = ["Late", FIRST_PARAGRAPH, "The timetable", "The report", SECOND_PARAGRAPH]
    assert model.main_texts([page]) == ["\n\n".join(blocks)]


def test_form_only_page_has_no_main_text(model):
    fields = "<label>Name <input></label><label>Password <input type=password></label>"
    form = f"<form><h1>Sign in</h1><p>Enter your details to go on.</p>{fields}</form>"
    assert model.main_texts([form, f"<nav>{NAV_LINKS}</nav><main>{form}</main>"]) == [
        "",
        "",
    ]


def test_excludes_block_with_tied_class_probabilities(model):
    zero_weight_model = ContentModel(*(0 * weights for weights in model.weights))
    assert zero_weight_model.main_texts([f"<p>{FIRST_PARAGRAPH}</p>"]) == [""]


def test_keeps_single_word_article(model):
    page = f"<nav>{NAV_LINKS}</nav><article><p>Cancelled</p></article><footer>© Coast Post</footer>"
    assert model.main_texts([page]) == ["Cancelled"]


def test_accuracy_on_unseen_layouts(model):
    htmls, texts = zip(*generate_labelled_pages(400, seed=1))
    actual, expected = (
        {
            (page, block)
            for page, text in enumerate(page_texts)
            for block in text.split("\n\n")
        }
        for page_texts in (model.main_texts(list(htmls)), texts)
    )
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_full_recall_on_dev_pages(model):
    htmls, expected = zip(*map(unmarked, DEV_PAGES.values()))
    actual = [text.split("\n\n") for text in model.main_texts(list(htmls))]
    assert [
        set(blocks) - set(extracted) for blocks, extracted in zip(expected, actual)
    ] == [set()] * len(actual)
    assert (
        sum(
            len({*extracted} - {*blocks, ""})
            for blocks, extracted in zip(expected, actual)
        )
        <= 4
    )


def test_accuracy_on_held_out_handwritten_pages(model):
    htmls, expected = zip(*map(unmarked, HELD_OUT_PAGES.values()))
    exact_matches = [
        text == "\n\n".join(b)
        for text, b in zip(model.main_texts(list(htmls)), expected)
    ]
    assert np.mean(exact_matches) >= 0.9


def test_fit_learns_from_labelled_pages(spark):
    page = "<article><p>{} is the story.</p></article><aside>{} is the note.</aside>"
    rows = [(page.format(n, -n), f"{-n} is the note.") for n in range(20)]
    rows += [(None, "a"), ("b", None)]
    sidebar_model = ContentModel.fit(
        create_df(spark, rows, "html string, text string"), max_pages=10
    )
    assert sidebar_model.main_texts([page.format("This", "That")]) == [
        "That is the note."
    ]
    with pytest.raises(ValueError, match="no labelled pages"):
        ContentModel.from_examples([])


def test_handles_edge_case_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS}</nav><footer>© Coast Post</footer>", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (
            "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000,
            "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        ),
        (
            "<article>" + "<div><span>" * 2000 + ARTICLE_HTML,
            f"Ferry late\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
        ),
    ]
    pages = add_conflicting_columns(
        create_df(spark, cases, "html string, wanted string"), "text"
    )
    actual = collect_dicts(model.extract(pages))
    assert len(actual) == len(cases) and has_passthrough_columns(actual)
    assert [row["text"] == row["wanted"] for row in actual] == [True] * len(cases)
    assert collect_dicts(model.extract(pages.limit(0))) == []
