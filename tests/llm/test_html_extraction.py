"""Test message passing against brute-force enumeration, malformed HTML parsing, and extraction from synthetic pages."""

import random
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm import queries
from chartloom.llm.dom import parse_page
from chartloom.llm.dom_features import extract_node_features
from chartloom.llm.html_extraction import extract_main_text, fit_content_model
from chartloom.llm.tree_model import Forest, Tree, TreeModel
from tests.llm.corpus import (
    documents,
    sort_null_safe,
    generate_prose,
    collect_sorted_tuples,
)

PAGE_SCHEMA = "page_id bigint, html string"
LABELLED_SCHEMA = "html string, main_text string"


def labelled_page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def generate_text(max_words: int) -> str:
        return generate_prose(rng.getrandbits(32), rng.randint(1, max_words))

    def generate_boilerplate() -> str:
        templates = [
            '<nav><a href="/">{}</a></nav>',
            '<div class="ad">{}</div>',
            "<aside><p>{}</p></aside>",
            '<div id="comments"><article><p>{}</p></article></div>',
            "<form><p>{}</p><input></form>",
            "<footer>{}</footer>",
        ]
        return "".join(
            template.format(generate_text(60))
            for template in rng.sample(templates, rng.randint(0, 3))
        )

    title, *paragraphs = blocks = [
        generate_text(8),
        *(generate_text(rng.choice([2, 80])) for _ in range(rng.randint(0, 6))),
    ]
    article = f"<article><h1>{title}</h1>{''.join(f'<p>{block}</p>' for block in paragraphs)}{generate_boilerplate()}</article>"
    return generate_boilerplate() + article + generate_boilerplate(), " ".join(blocks)


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    invalid_rows = [(None, "text"), ("<p>text</p>", None), ("", "")]
    return fit_content_model(
        documents(
            spark, [*map(labelled_page, range(400)), *invalid_rows], LABELLED_SCHEMA
        ),
        max_pages=300,
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    model = TreeModel(rng.normal(size=6), rng.normal(size=(2, 2)))
    parent_lists = ([0, 0, 1, 1, 0, 4, 5], [0])
    trees = [
        Tree(np.array(parents), rng.integers(6, size=(len(parents), 2)))
        for parents in parent_lists
    ]
    forest = Forest(trees)
    states = np.array(list(product([0, 1], repeat=8)))
    children = np.arange(1, 7)
    pairs = 2 * states[:, forest.parents[children]] + states[:, children]
    weights = np.exp(
        states @ model.weights[forest.features].sum(axis=1)
        + model.potentials.ravel()[pairs].sum(axis=1)
    )
    weights /= weights.sum()
    node_marginals, edge_marginals = model.marginals(forest)
    assert node_marginals == pytest.approx(weights @ states)
    assert edge_marginals.ravel() == pytest.approx(
        [weights @ (pairs == pair).sum(axis=1) for pair in range(4)]
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>un<b>bro</b>ken&nbsp;&amp;amp; &#x1F600;\n\t x<br>y",
            ["unbroken &amp; 😀 x y"],
        ),
        (
            "<p>On <relative-time>Monday</relative-time>, <x-y>a</x-y>b<li>c<x-y>d</x-y>",
            ["On Monday, ab", "cd"],
        ),
        ("<app-top>one</app-top><app-body><b>two</b></app-body>", ["one", "two"]),
        ("<p><b>open<p>next", ["open", "next"]),
        (
            "<p hidden>no<p>next<ul><li hidden>no<li>item</ul><div hidden><p>no<p>no</div>",
            ["next", "item"],
        ),
        (
            "<SCRIPT src=a/>no</ScRiPt ><svg/><script src='b'/>&#0065;<a href=/x/>&#x42;</a>",
            ["AB"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a>b">seen <span hidden>not</span>too</p><div style="display: none"><p>no</div>',
            ["seen too"],
        ),
        (
            "</div><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f</p>g<![x]>h",
            [*"abcdef", "gh"],
        ),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<a b='", "<!--", "<script>", "<title ", "&#99", "9", "<b>", "</p>"],
)
def test_parses_repetitive_or_unterminated_markup_in_linear_time(unit):
    start = time.process_time()
    assert parse_page(f"<p>kept</p>&#{unit * 100_000}")[2].text == "kept"
    assert time.process_time() - start < 5


def test_part_classification_uses_tags_classes_and_roles_but_ignores_styles_and_anchors():
    html = (
        '<nav></nav><div class="rightRail"></div><div role="main"></div><div class="post-comments"></div>'
        '<div class="border-bottom shadow"></div><h2 id="related-work"></h2>'
    )
    assert [node.part for node in parse_page(html)[1:]] == [
        "menu",
        "sidebar",
        "main",
        "comment",
        "",
        "",
    ]


@pytest.mark.parametrize(
    "html, part",
    [
        ('<div id="topnav">', "menu"),
        ('<div class="usercomments">', "comment"),
        ('<div class="adbox">', "advert"),
        ('<div class="address download">', ""),
        ('<article class="post category-social tag-cookies author-ann">', "article"),
        ('<article class="post comments-open">', "article"),
        ('<article class="comment">', "comment"),
        ('<div class="post-header">', "title"),
        ('<section id="search-options">', ""),
        ('<section id="comment-section">', "comment"),
        ('<pre><span class="comment">text', ""),
    ],
)
def test_classifies_compound_and_misleading_names(html, part):
    assert parse_page(html)[-1].part == part


TAGS = "p a li td tr div b svg h1 form br".split()
FRAGMENTS = [f"<{end}{tag}>" for tag in TAGS for end in ("", "/")]
FRAGMENTS += ["<span class=ad>", "<p hidden>", "<![", "<", "&#", "x "]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments))
    assert all(node.parent < index for index, node in enumerate(nodes) if index)
    assert len(extract_node_features(nodes)) == len(nodes)


def test_held_out_pages_are_extracted_exactly(spark, model):
    pages = [labelled_page(seed) for seed in range(1000, 1100)]
    extracted_df = extract_main_text(
        documents(spark, enumerate(html for html, _ in pages), PAGE_SCHEMA), model
    )
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == sort_null_safe(
        enumerate(text for _, text in pages)
    )


def test_learns_class_names_from_labelled_pages_and_saves_model(spark, tmp_path):
    def generate_page(seed: int) -> tuple[str, str]:
        # Synthetic class names: "zorb" is unknown and marks boilerplate; "promo" suggests an ad but marks content.
        blocks = [
            (name, generate_prose(3 * seed + n, 30))
            for n, name in enumerate(["zorb", "promo", "plain"])
        ]
        random.Random(seed).shuffle(blocks)
        html = "".join(f'<p class="{name}">{text}</p>' for name, text in blocks)
        return f"<article>{html}</article>", " ".join(
            text for name, text in blocks if name != "zorb"
        )

    labelled_path = str(tmp_path / "labelled")
    model_file = str(tmp_path / "model.npz")
    documents(spark, map(generate_page, range(200)), LABELLED_SCHEMA).write.parquet(
        labelled_path
    )
    documents(
        spark, [(n, generate_page(n)[0]) for n in range(200, 220)], PAGE_SCHEMA
    ).write.parquet(str(tmp_path / "pages.parquet"))
    for training_kwargs in ({"labelled_path": labelled_path}, {}):
        extracted_df = queries.extract_pages(
            spark, str(tmp_path), model_file=model_file, **training_kwargs
        )
        assert collect_sorted_tuples(extracted_df, "page_id", "text") == [
            (n, generate_page(n)[1]) for n in range(200, 220)
        ]


def test_handles_edge_case_rows(spark, model):
    long_page = f"<article><h1>title</h1>{f'<p>{generate_prose(1)}' * 11_000}"
    deep_page = f"<article><h1>title</h1><p>{generate_prose(2)}</p></article><footer>{'<div>' * 3000}deep"
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>menu</a></nav>", ""),
        labelled_page(1),
        labelled_page(1),
    ]
    cases += [
        (long_page, " ".join(["title", *[generate_prose(1)] * 11_000])),
        (deep_page, f"title {generate_prose(2)}"),
    ]
    pages_df = documents(spark, [(None, html) for html, _ in cases], PAGE_SCHEMA)
    extracted_df = extract_main_text(
        pages_df.withColumn("text", pages_df["key"]), model
    )
    assert extracted_df.columns == [
        name for name in pages_df.columns if name != "html"
    ] + ["text"]
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == sort_null_safe(
        (None, text) for _, text in cases
    )


def test_handles_empty_tables(spark, model):
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA), model).count() == 0
    untrained = fit_content_model(documents(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        extract_main_text(documents(spark, [(1, "<p>text")], PAGE_SCHEMA), untrained),
        "text",
    ) == [("",)]
