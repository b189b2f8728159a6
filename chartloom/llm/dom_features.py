"""Per-node features for the content model: markup, text, and position relative to the headline and content root.

Most features are crossed with the node's zone, which is inferred from known role keywords. Nearby id and class tokens
and text-only features have their own weights, so the model can learn new names and override misleading ones.
"""

import re
from collections.abc import Sequence
from zlib import crc32

import numpy as np

from chartloom.llm.dom import TEXT, Node

N_WEIGHTS = 2**18
_NAMES_PER_NODE = 4
FEATURES_PER_NODE = 17 + _NAMES_PER_NODE

_CONTENT_ZONES = ("article", "main")
_NON_BOILERPLATE_ZONES = ("", "title", *_CONTENT_ZONES)
# Keywords that are common in short boilerplate text.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|comments?|cookies|copyright|newsletter|posted|privacy|reply|says|share|sponsored"
    r"|subscribe)\b"
)


def extract_node_features(nodes: Sequence[Node]) -> np.ndarray:
    """Return each node's ``FEATURES_PER_NODE`` hashed features as indices into the weight vector."""
    char_counts = _subtree_sums(nodes, [len(node.text) for node in nodes])
    link_chars = _subtree_sums(nodes, [node.link_chars for node in nodes])
    control_counts = _subtree_sums(nodes, [node.controls for node in nodes])
    boilerplate_hits = _subtree_sums(
        nodes,
        [
            len(node.text) < 200
            and bool(_BOILERPLATE_PATTERN.search(node.text.lower()))
            for node in nodes
        ],
    )
    zones = _assign_zones(nodes, char_counts)
    content_zone = next((zone for zone in _CONTENT_ZONES if zone in zones), "")
    headline_paths = _relative_paths(nodes, char_counts, _find_headline(nodes, zones))
    content_paths = _relative_paths(
        nodes, char_counts, _find_content_root(nodes, char_counts, zones)
    )

    features = []
    for index, (node, zone, name_tokens) in enumerate(
        zip(nodes, zones, _nearest_name_tokens(nodes))
    ):
        zone_key = (
            f"{zone if zone in _NON_BOILERPLATE_ZONES else 'furniture'} {content_zone}"
        )
        tag = f"{TEXT} {nodes[node.parent].tag}" if node.text else node.tag
        size_bin = min(char_counts[index].bit_length(), 11)
        share_bin = 4 * char_counts[index] // (char_counts[0] + 1)
        link_density_bin = min(4 * link_chars[index] // (char_counts[index] + 1), 3)
        (up, down, side), (content_up, content_down, content_side) = (
            headline_paths[index],
            content_paths[index],
        )
        features += [
            f"zone {zone} {content_zone}",
            f"area {zone_key} {bool(node.text)}",
            f"tag {zone_key} {tag}",
            f"nesting {zone_key} {tag} {nodes[node.parent].tag} {node.part == zone}",
            f"links {zone_key} {link_density_bin} {tag}",
            f"size {zone_key} {size_bin} {link_density_bin}",
            f"share {zone_key} {share_bin} {control_counts[index] > 0}",
            f"ending {zone_key} {tag} {size_bin // 3} {node.text.endswith(('.', '!', '?'))}",
            f"cue {zone_key} {boilerplate_hits[index] > 0} {size_bin // 3} {tag}",
            f"headline {zone_key} {up} {side}",
            f"below {zone_key} {up} {down} {side} {tag}",
            f"core {zone_key} {content_up} {content_side}",
            f"both {zone_key} {up} {side} {content_up} {content_down} {content_side}",
            f"text {tag} {size_bin} {link_density_bin}",
            f"text cue {boilerplate_hits[index] > 0} {control_counts[index] > 0} {link_chars[index] > 0} {size_bin // 3}",
            f"name by core {name_tokens[0]} {content_up} {content_side}",
            f"name by headline {name_tokens[0]} {zone_key} {min(up or 0, 2)}",
            *[f"name {token}" if token else f"unnamed {zone}" for token in name_tokens],
        ]
    return np.array(
        [crc32(feature.encode()) % N_WEIGHTS for feature in features], np.int32
    ).reshape(-1, FEATURES_PER_NODE)


def subtree_any(nodes: Sequence[Node], flags: Sequence[bool]) -> list[bool]:
    """Return whether each node or any of its descendants is flagged."""
    return [count > 0 for count in _subtree_sums(nodes, list(flags))]


def _subtree_sums(nodes: Sequence[Node], values: list[int]) -> list[int]:
    for index in range(len(nodes) - 1, 0, -1):
        values[nodes[index].parent] += values[index]
    return values


def _nearest_name_tokens(nodes: Sequence[Node]) -> list[tuple[str, ...]]:
    """Return each node's name tokens, then its ancestors' up to an article, truncated or padded to a fixed length."""
    padding = ("",) * _NAMES_PER_NODE
    name_tokens = [padding]
    for node in nodes[1:]:
        inherited = (
            padding
            if node.part in _CONTENT_ZONES and node.names
            else name_tokens[node.parent]
        )
        name_tokens.append((node.names + inherited)[:_NAMES_PER_NODE])
    return name_tokens


def _assign_zones(nodes: Sequence[Node], char_counts: Sequence[int]) -> list[str]:
    """Assign each node a zone based on its own role and those of its ancestors.

    The role of an element that wraps the article, such as a ``sidebar-left`` container or an unclosed menu, is ignored.
    """
    has_main_content = subtree_any(
        nodes, [node.tag in ("h1", "main") for node in nodes]
    )
    zones = [""]
    for index, node in enumerate(nodes[1:], 1):
        parent_zone, role = zones[node.parent], node.part
        if role == "header":
            role = "title" if parent_zone in _CONTENT_ZONES else role
        elif role in _CONTENT_ZONES:
            role = parent_zone if parent_zone == "article" else role
        elif (
            has_main_content[index]
            and role != "title"
            and not (node.closed and node.tag in ("aside", "footer", "nav"))
        ):
            role = "" if 5 * char_counts[index] > char_counts[0] else role
        zones.append(
            role if role and parent_zone in _NON_BOILERPLATE_ZONES else parent_zone
        )
    return zones


def _find_headline(nodes: Sequence[Node], zones: Sequence[str]) -> int | None:
    headings = [
        i
        for i, node in enumerate(nodes)
        if node.tag in ("h1", "h2") and zones[i] in _NON_BOILERPLATE_ZONES
    ]
    return min(
        headings,
        key=lambda i: (zones[i] == "", nodes[i].tag, zones[i] == "main"),
        default=None,
    )


def _find_content_root(
    nodes: Sequence[Node], char_counts: Sequence[int], zones: Sequence[str]
) -> int | None:
    """Find the element that directly contains the most non-link text, skipping wrappers around a single text node."""
    non_link_chars, containers = [0] * len(nodes), [0]
    for index, node in enumerate(nodes[1:], 1):
        containers.append(
            node.parent
            if char_counts[node.parent] > char_counts[index]
            else containers[node.parent]
        )
        if node.text and zones[index] in _NON_BOILERPLATE_ZONES:
            non_link_chars[containers[index]] += len(node.text) - node.link_chars
    return (
        non_link_chars.index(max(non_link_chars)) if max(non_link_chars) > 0 else None
    )


def _relative_paths(
    nodes: Sequence[Node], char_counts: Sequence[int], origin: int | None
) -> list[tuple]:
    """Return the path from ``origin`` to each node as (steps up, steps down, relative document order).

    Step counts are capped, and wrappers that add no text to their child are not counted.
    """
    if origin is None:
        return [(None, None, None)] * len(nodes)
    is_step = [
        char_counts[node.parent] > n_chars for node, n_chars in zip(nodes, char_counts)
    ]
    steps_up, index = {origin: 0}, origin
    while index:
        steps_up[nodes[index].parent] = min(steps_up[index] + is_step[index], 4)
        index = nodes[index].parent
    paths: list[tuple] = []
    for index, node in enumerate(nodes):
        if index in steps_up:
            paths.append((steps_up[index], 0, "around"))
        else:
            up, down, _ = paths[node.parent]
            paths.append(
                (
                    up,
                    min(down + is_step[index], 5),
                    "before" if index < origin else "after",
                )
            )
    return paths
