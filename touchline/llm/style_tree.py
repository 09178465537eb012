"""Main-text extraction from web pages using site style trees (Yi, Liu and Li, KDD 2003).

A host's pages are merged into one tree, where containers with the same path share a node. Whatever a site repeats is
boilerplate: a node's importance reflects how much its layout and content vary across pages, both measured by entropy.
The tree is a table of nodes built by aggregation, so a host's pages never have to be collected in a single task.

Entropy cannot distinguish an article from rotating ads or reader comments, and gives no signal for a single-page host.
A subtree's importance is therefore also weighted by its markup role and by its fraction of non-link text.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import compress
from operator import and_, mul, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.llm.frames import (
    annotate_documents,
    flat_map_rows,
    salted_join,
    broadcast_or_salted_join,
)
from touchline.llm.outline import (
    ARTICLE,
    MAIN,
    NOISE,
    SUSPECT,
    Outline,
    read_outline,
    text_hash,
)
from touchline.workspace import materialize

# Weight of the descendants in a node's importance, applied once per distinct layout of the node.
ATTENUATION = 0.9
# Importance multipliers for subtrees whose markup suggests boilerplate.
MARKUP_WEIGHTS = {NOISE: 0.25, SUSPECT: 0.7}
_NODE_BYTES = 64
# Sentinels stored in place of a block's character count to mark container-level features.
_LAYOUT, _CONTENT = 0, -1

_OUTLINE_SCHEMA = """paths array<long>, parents array<int>, roles array<int>,
    blocks array<string>, owners array<int>, unlinked array<int>, titles array<boolean>"""


def build_style_tree(page_features: DataFrame) -> DataFrame:
    """Aggregate the pages' ``features`` into one row per ``node`` of each site.

    ``layout_entropy`` is the entropy of the node's ``layouts`` (its sequences of children) across its ``pages``.
    ``content_entropy`` is the length-weighted mean entropy of its text blocks across the pages that contain them. Both
    are in nats. ``novelty`` is the number of distinct contents divided by the number of pages where the node has text,
    which detects rotating text from fewer pages.
    """
    features = page_features.select("site", inline("features")).withColumn(
        "node", xxhash64("site", "path")
    )
    counts = features.groupBy("node", "feature", "chars").agg(count("*").alias("n"))
    layout_freq = when(col("chars") == _LAYOUT, col("n"))
    num_pages = F.sum(layout_freq)
    char_count = col("n") * greatest("chars", lit(0))
    content_freq = when(col("chars") == _CONTENT, col("n"))
    measures = struct(
        num_pages.alias("pages"),
        count(layout_freq).alias("layouts"),
        F.round(log(num_pages) - F.sum(layout_freq * log("n")) / num_pages, 6).alias(
            "layout_entropy"
        ),
        F.round(try_divide(F.sum(char_count * log("n")), F.sum(char_count)), 6).alias(
            "content_entropy"
        ),
        try_divide(count(content_freq), F.sum(content_freq)).alias("novelty"),
    )
    return counts.groupBy("node").agg(measures.alias("measures"))


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its ``html``, with one line per block.

    A subtree is pruned if its importance is below ``threshold`` times that of the page's most variable text, so a site
    of duplicate pages still keeps its article. Null or empty HTML gives an empty string. A page whose URL has no host
    is treated as its own site. Pages are never truncated. If containers tie on text length, the first is taken as the
    article. Duplicate rows are each counted and returned. Empty input gives empty output. Other columns are ignored.
    """
    host = regexp_extract(
        lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    site = when(host != "", xxhash64(host)).otherwise(xxhash64("html")).alias("site")
    sources = pages.select("page_id", "url", site, col("html").alias("text"))
    # Pages with the same containers need the same tree nodes, so they share a join key.
    shape = xxhash64("site", "paths").alias("shape")

    feature_schema = "paths array<long>, features array<struct<path: long, feature: long, chars: int>>"
    page_features = materialize(
        annotate_documents(sources, _extract_page_features, feature_schema).select(
            "site", shape, "paths", "features"
        )
    )
    shapes = (
        page_features.select("site", "shape", "paths")
        .distinct()
        .select("*", posexplode("paths"))
    )
    shape_nodes = materialize(
        shapes.select("shape", "pos", xxhash64("site", "col").alias("node"))
    )
    sorted_measures = sort_array(collect_list(struct("pos", "measures")))[
        "measures"
    ].alias("measures")
    shape_measures = materialize(
        salted_join(shape_nodes, build_style_tree(page_features), "node", "shape")
        .groupBy("shape")
        .agg(sorted_measures)
    )

    def prune_page(
        page_id: object, url: str | None, measures: list[dict], **outline: list
    ) -> Iterator[tuple]:
        yield page_id, url, "\n".join(
            _select_main_blocks(Outline(**outline), measures, threshold)
        )

    outlines = annotate_documents(
        sources, lambda texts: map(read_outline, texts), _OUTLINE_SCHEMA
    ).select("*", shape)
    joined = broadcast_or_salted_join(
        outlines, shape_measures, "shape", "page_id", shape_nodes.count() * _NODE_BYTES
    )
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return flat_map_rows(
        joined.select("page_id", "url", "measures", *Outline._fields),
        prune_page,
        schema,
    )


def _extract_page_features(texts: list[str]) -> Iterator[tuple]:
    """Yield each page's paths and features: every container's layout hash, content hash and distinct blocks."""
    for page in map(read_outline, texts):
        layouts = [0] * len(page.paths)
        for path, parent in zip(page.paths[1:], page.parents[1:]):
            layouts[parent] = text_hash(str(path), layouts[parent])
        blocks = {
            (page.paths[owner], text_hash(block), len(block))
            for block, owner in zip(page.blocks, page.owners)
        }
        contents = Counter()
        for path, block_hash, _ in blocks:
            contents[path] ^= block_hash
        layout_rows = [
            (path, layout, _LAYOUT) for path, layout in zip(page.paths, layouts)
        ]
        yield page.paths, [
            *layout_rows,
            *((path, content, _CONTENT) for path, content in contents.items()),
            *blocks,
        ]


def _compute_subtree_sums(page: Outline, block_values: list) -> list:
    """Sum ``block_values`` over each container's subtree."""
    sums = [0] * len(page.paths)
    for owner, value in zip(page.owners, block_values):
        sums[owner] += value
    for node in range(len(sums) - 1, 0, -1):
        sums[page.parents[node]] += sums[node]
    return sums


def _compute_importances(
    page: Outline, measures: list[dict], block_mask: list[bool]
) -> list[float]:
    """Compute each container's composite importance: its layout importance blended with the mean of its contents.

    Content scores are normalized by the most variable container that has blocks in ``block_mask`` or has text only on
    other pages. Measures are scaled by the number of pages that contain the container's parent, so a section shared by
    a few duplicate pages is not treated as boilerplate.
    """
    max_entropies = [
        math.log(max(measures[parent]["pages"], 2)) for parent in page.parents
    ]
    page_ratios = [
        stats["pages"] / measures[parent]["pages"]
        for stats, parent in zip(measures, page.parents)
    ]
    variability = {
        node: max(
            min(
                1 - stats["content_entropy"] / max_entropies[node],
                1 - (1 - stats["novelty"]) * page_ratios[node],
            ),
            1e-3,
        )
        for node, stats in enumerate(measures)
        if stats["content_entropy"] is not None
    }
    max_variability = max(
        map(
            variability.get,
            [*compress(page.owners, block_mask), *variability.keys() - page.owners],
        ),
        default=1,
    )
    chars = _compute_subtree_sums(page, list(map(len, page.blocks)))
    weighted_sums = [0.0] * len(chars)
    importances = [0.0] * len(chars)
    for block, owner in zip(page.blocks, page.owners):
        weighted_sums[owner] += len(block) * min(
            variability[owner] / max_variability, 1
        )
    for node in (node for node in reversed(range(len(chars))) if chars[node]):
        content_weight = max(ATTENUATION ** measures[node]["layouts"], 0.5)
        layout_score = measures[node]["layout_entropy"] / max_entropies[node]
        importances[node] = (
            1 - content_weight
        ) * layout_score + content_weight * weighted_sums[node] / chars[node]
        weighted_sums[page.parents[node]] += importances[node] * chars[node]
    return importances


def _select_main_blocks(
    page: Outline, measures: list[dict], threshold: float
) -> Iterator[str]:
    """Return the blocks that remain after pruning noisy subtrees.

    A subtree is noisy if neither its root nor any descendant is important. Links and boilerplate markup reduce its
    importance. The markup penalty is skipped for a wrapper that contains the title and most of the text.
    """
    sizes = list(map(len, page.blocks))
    chars, unlinked, titles = (
        _compute_subtree_sums(page, values)
        for values in (sizes, page.unlinked, page.titles)
    )
    weights = [1.0] * len(chars)
    for node, (parent, role) in enumerate(zip(page.parents, page.roles)):
        is_wrapper = titles[node] and 2 * unlinked[node] > unlinked[0]
        weights[node] = min(
            weights[parent], 1 if is_wrapper else MARKUP_WEIGHTS.get(role, 1)
        )
    non_noise_mask = [weights[owner] > MARKUP_WEIGHTS[NOISE] for owner in page.owners]

    is_important = [False] * len(chars)
    importances = _compute_importances(
        page, measures, _select_article_blocks(page, non_noise_mask) or non_noise_mask
    )
    for node, importance in reversed(list(enumerate(importances))):
        non_link_weight = (
            1 if titles[node] else min(1.5 * unlinked[node] / max(chars[node], 1), 1)
        )
        is_important[node] |= weights[node] * non_link_weight * importance >= threshold
        is_important[page.parents[node]] |= is_important[node]
    block_mask = [is_important[node] for node in page.owners]
    return compress(
        page.blocks,
        _select_article_blocks(page, block_mask)
        or _select_blocks_near_title(page, block_mask),
    )


def _subtree_block_mask(page: Outline, node_mask: list[bool]) -> list[bool]:
    """Return a mask of the blocks in the subtree of any container selected by ``node_mask``."""
    for node, parent in enumerate(page.parents):
        node_mask[node] |= node_mask[parent]
    return [node_mask[owner] for owner in page.owners]


def _select_article_blocks(page: Outline, block_mask: list[bool]) -> list[bool] | None:
    """Narrow ``block_mask`` to the ``ARTICLE`` role, falling back to ``MAIN``. Return None if neither qualifies.

    A role qualifies if its blocks include the title or over a third of the selected text. A selected title is kept
    either way.
    """
    total_chars = sum(compress(page.unlinked, block_mask))
    for role in ARTICLE, MAIN:
        role_mask = list(
            map(
                and_,
                block_mask,
                _subtree_block_mask(
                    page, [node_role == role for node_role in page.roles]
                ),
            )
        )
        if any(compress(page.titles, role_mask)):
            return role_mask
        if 3 * sum(compress(page.unlinked, role_mask)) > total_chars:
            return list(map(or_, role_mask, map(and_, block_mask, page.titles)))
    return None


def _select_blocks_near_title(page: Outline, block_mask: list[bool]) -> list[bool]:
    """Narrow ``block_mask`` to the smallest subtree with the title, the largest container and over a third of the text.

    On a page without semantic markup, this separates the article from reader comments, which vary just as much.
    """
    sizes = list(map(mul, page.unlinked, block_mask))
    node_sizes = Counter()
    for owner, size in zip(page.owners, sizes):
        node_sizes[owner] += size
    subtree_sizes = _compute_subtree_sums(page, sizes)
    titles = _compute_subtree_sums(page, list(map(and_, page.titles, block_mask)))
    node = max(node_sizes, key=node_sizes.get, default=0)
    while node and not (titles[node] and 3 * subtree_sizes[node] > subtree_sizes[0]):
        node = page.parents[node]
    return list(
        map(
            and_,
            block_mask,
            _subtree_block_mask(page, [i == node for i in range(len(subtree_sizes))]),
        )
    )
