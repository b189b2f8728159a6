"""Main text extraction from web pages, using a graphical model over the DOM tree.

A node is in state 1 if its subtree contains any main text. Belief propagation runs from the leaves to the root and
back, so context matters: a short line within an article is kept, while a long comment is dropped with its section.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.llm.dom import Node, parse_page
from chartloom.llm.dom_features import (
    FEATURES_PER_NODE,
    N_WEIGHTS,
    subtree_any,
    extract_node_features,
)
from chartloom.llm.rows import null_to_empty
from chartloom.llm.tree_model import Forest, Tree, TreeModel

MAX_TRAINING_PAGES = 3000
TRAINING_PASSES = 8
_NODE_BATCH_SIZE = 20_000


def fit_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    passes: int = TRAINING_PASSES,
) -> TreeModel:
    """Train on pages (``html``) labelled with ``main_text``, their content blocks joined by spaces.

    A deterministic sample of at most ``max_pages`` is parsed on the executors, and only its features are collected.
    Rows with a null in either column are dropped. A model trained on no pages extracts no text.
    """
    valid_pages = labelled_pages.select(
        *[F.make_valid_utf8(name).alias(name) for name in ("html", "main_text")]
    ).dropna()
    hashed_pages = valid_pages.withColumn("draw", F.xxhash64("html", "main_text"))
    sample = hashed_pages.filter(
        F.pmod("draw", F.lit(max(valid_pages.count(), 1))) < max_pages
    )

    def build_labelled_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html, main_text, sample_hash in zip(*batch.to_pydict().values()):
                nodes = parse_page(html)
                parents, features, _ = _build_feature_tree(nodes)
                rows.append(
                    (
                        sample_hash,
                        parents,
                        features.ravel(),
                        _label_nodes(nodes, main_text),
                    )
                )
            yield pa.record_batch(list(map(list, zip(*rows))), ["draw", *Tree._fields])

    schema = (
        "draw bigint, parents array<bigint>, features array<int>, states array<boolean>"
    )
    table = (
        sample.mapInArrow(build_labelled_trees, schema)
        .orderBy("draw")
        .limit(max_pages)
        .drop("draw")
        .toArrow()
    )
    rows = (
        [cell.values.to_numpy(zero_copy_only=False) for cell in row]
        for row in zip(*table.columns)
    )
    trees = [
        Tree(parents, features.reshape(-1, FEATURES_PER_NODE), states)
        for parents, features, states in rows
    ]
    return TreeModel.fit(trees, N_WEIGHTS, passes)


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks with content probability above ``min_probability``, joined by spaces.

    Character references are decoded and whitespace is collapsed. Pages of any length and depth are parsed in full, and
    malformed markup is repaired. A page that is null, empty or has no content produces an empty string. All rows are
    preserved, including duplicates and rows with a null id. Other columns pass through, except that an existing
    ``text`` column is overwritten. Empty input returns no rows.
    """

    def extract_batch(parsed_pages: Sequence[list[Node]]) -> Iterator[str]:
        forest = Forest([_build_feature_tree(nodes) for nodes in parsed_pages])
        is_content = model.marginals(forest)[0] > min_probability
        for nodes, flags in zip(parsed_pages, np.split(is_content, forest.roots[1:])):
            yield " ".join(
                node.text for node, flag in zip(nodes, flags) if flag and node.text
            )

    @F.arrow_udf("string")
    def extract_text(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for batch in _parse_in_batches(html_pages)
                for text in extract_batch(batch)
            ],
            pa.string(),
        )

    row = (
        F.struct("*")
        .withField("text", extract_text(F.make_valid_utf8(null_to_empty("html"))))
        .dropFields("html")
    )
    return pages.select(F.inline(F.array(row)))


def _parse_in_batches(html_pages: pa.Array) -> Iterator[list[list[Node]]]:
    batch, n_nodes = [], 0
    for html in html_pages:
        batch.append(parse_page(html.as_py()))
        n_nodes += len(batch[-1])
        if n_nodes >= _NODE_BATCH_SIZE:
            yield batch
            batch, n_nodes = [], 0
    if batch:
        yield batch


def _build_feature_tree(nodes: Sequence[Node]) -> Tree:
    return Tree(np.array([node.parent for node in nodes]), extract_node_features(nodes))


def _label_nodes(nodes: Sequence[Node], main_text: str) -> list[bool]:
    """Label each node by whether its subtree contains main text.

    Blocks are matched in reverse order, because a page often shows its title once before the article repeats it.
    """
    target_text = " " + " ".join(main_text.split())
    end, is_content = len(target_text), []
    for node in reversed(nodes):
        is_content.append(
            bool(node.text) and target_text.endswith(f" {node.text}", 0, end)
        )
        end -= (len(node.text) + 1) * is_content[-1]
    return subtree_any(nodes, is_content[::-1])
