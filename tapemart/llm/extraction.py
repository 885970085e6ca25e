"""Extract the main text of web pages, labelling each block as content or boilerplate with a minimum cut.

A logistic regression classifier gives each block its log odds of being content, which become its source and
sink capacities. Edges between consecutive blocks and between DOM siblings penalise giving neighbours different
labels, with a higher penalty for closer blocks. The minimum cut is the labelling with the lowest total cost,
so a short line inside an article is kept and a long line inside a menu is dropped.

The classifier is weakly supervised and needs no labelled pages. It trains on blocks with semantic markup, such
as ``article`` or ``nav``, and learns to classify unmarked blocks from their text and position.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    length,
    make_valid_utf8,
    xxhash64,
)

from tapemart.llm.html_blocks import (
    ARTICLE,
    FRAME,
    NEUTRAL,
    PARAGRAPH_TAGS,
    TextBlock,
    BlockElement,
    parse_blocks,
)

Edge = tuple[int, int, int]

_CAPACITY_SCALE = 20
_FIT_STEPS = 200
_SENTENCE_TERMINATORS = tuple('.!?…:"”»。！？')
_MAX_NOTICE_CHARS = 300
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|our newsletter"
    r"|^(?:advertisement|copyright \d{4}|sponsored|share this|leave a (?:comment|reply)|skip to)\b"
)


class BlockFeatures(NamedTuple):
    """The feature vector of a block. Also used to hold the classifier's weight for each feature."""

    bias: float
    log_words: float
    ends_sentence: float
    is_paragraph: float
    is_title: float
    link_share: float
    reads_like_notice: float
    in_densest_box: float
    is_insert: float


@dataclass(frozen=True)
class BlockCosts:
    """Content log odds for block features and markup zones, and the penalty for labelling siblings differently.

    The default ``weights`` are the prior used by ``fit_block_costs``.
    """

    weights: BlockFeatures = BlockFeatures(
        bias=-3.9,
        log_words=0.6,
        ends_sentence=0.7,
        is_paragraph=0.7,
        is_title=6.5,
        link_share=-5.5,
        reads_like_notice=-3.0,
        in_densest_box=4.4,
        is_insert=-9.0,
    )
    in_article: float = 3.2
    beside_article: float = -3.0
    in_furniture: float = -15.0
    smoothness: float = 1.2


def fit_block_costs(
    pages: DataFrame,
    prior: BlockCosts = BlockCosts(),
    max_pages: int = 2000,
    prior_strength: float = 0.1,
) -> BlockCosts:
    """Fit the classifier on markup-labelled blocks from a sample of at most ``max_pages`` page ids.

    Minimises the mean log loss plus an L2 penalty of ``prior_strength`` times half the squared distance from
    the prior, so features absent from the sample keep their prior weights. Returns ``prior`` unchanged if the
    sample has no labelled blocks.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (html.as_py() for batch in batches for html in batch["html"]):
            blocks, elements = parse_blocks(html or "")
            featurized = zip(_extract_block_features(blocks, elements), blocks)
            rows = [
                [*features, block.zone == ARTICLE]
                for features, block in featurized
                if block.zone != NEUTRAL
            ]
            if rows:
                yield pa.record_batch({"example": list(np.array(rows, float).round(1))})

    sampled_ids = pages.select("page_id").orderBy(xxhash64("page_id")).limit(max_pages)
    sample = pages.join(broadcast(sampled_ids), "page_id", "left_semi").select(
        _sanitize_html_encoding()
    )
    # Safe to collect: rounding leaves at most a few thousand distinct feature vectors.
    example_counts = sorted(
        sample.mapInArrow(extract_examples, "example array<double>")
        .groupBy("example")
        .count()
        .collect()
    )
    if not example_counts:
        return prior
    examples, counts = map(np.array, zip(*example_counts))
    features = examples[:, :-1]
    labels = examples[:, -1]
    sample_weights = counts / counts.sum()
    weights = np.array(prior.weights)
    # This is a global upper bound on the Hessian, so every step decreases the loss.
    hessian_bound = (
        features.T * sample_weights / 4
    ) @ features + prior_strength * np.eye(len(weights))
    for _ in range(_FIT_STEPS):
        errors = sample_weights * (1 / (1 + np.exp(-features @ weights)) - labels)
        weights -= np.linalg.solve(
            hessian_bound,
            errors @ features + prior_strength * (weights - prior.weights),
        )
    return replace(prior, weights=BlockFeatures(*weights.round(3).tolist()))


def _sanitize_html_encoding() -> Column:
    return make_valid_utf8(col("html").cast("string")).alias("html")


def extract_main_text(pages: DataFrame, costs: BlockCosts = BlockCosts()) -> DataFrame:
    """Replace ``html`` with ``text`` (the main content) and ``n_chars`` (its length in code points), without a shuffle.

    Removes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a single space. Pages are never truncated, regardless of length or nesting depth.

    Null, empty or content-free HTML produces an empty string. Rows are processed independently, so duplicates
    are preserved and empty input produces empty output. Existing ``text`` and ``n_chars`` columns are
    overwritten; other columns pass through.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            yield pa.array(
                [extract_page_text(html.as_py() or "", costs) for html in html_batch],
                pa.string(),
            )

    extracted = pages.withColumn("text", extract(_sanitize_html_encoding())).drop(
        "html"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, costs: BlockCosts = BlockCosts()) -> str:
    """Return the text of a page's content blocks, joined with spaces."""
    blocks, elements = parse_blocks(html)
    terminal_capacities = [
        round(_CAPACITY_SCALE * log_odds)
        for log_odds in _content_log_odds(blocks, elements, costs)
    ]
    content_indices = minimum_cut(
        terminal_capacities,
        _build_smoothness_edges(blocks, elements, _CAPACITY_SCALE * costs.smoothness),
    )
    return " ".join(
        block.text for index, block in enumerate(blocks) if index in content_indices
    )


def _find_single_article_blocks(
    blocks: list[TextBlock], elements: list[BlockElement]
) -> range:
    """Return the block range of the page's outermost ``article``, or an empty range unless there is exactly one.

    Articles that start with a link are ignored because they may be teasers.
    """
    article_spans, stop = [], 0
    for element in elements:
        if element.tag == "article" and element.first >= stop:
            span = range(len(blocks))[element.first : element.stop]
            stop = span.stop
            if (
                any(blocks[index].zone == ARTICLE for index in span)
                and blocks[span[0]].link_share < 0.9
            ):
                article_spans.append(span)
    return article_spans[0] if len(article_spans) == 1 else range(0)


def _find_densest_blocks(
    blocks: list[TextBlock], elements: list[BlockElement]
) -> set[int]:
    """Return the block indices of the element with the highest text density score.

    The score measures non-link text, favouring direct children and blocks in the ARTICLE zone. Siblings with
    the same tag and classes are included, since an article may be split across them.
    """
    scores = Counter()
    for block in blocks:
        if block.zone < FRAME:
            container = (
                elements[block.box].parent
                if elements[block.box].tag in PARAGRAPH_TAGS
                else block.box
            )
            weight = (
                math.sqrt(len(block.text))
                * (1 - block.link_share)
                * (8 if block.zone == ARTICLE else 1)
            )
            scores[container] += weight
            if elements[elements[container].parent].tag not in ("html", "body"):
                scores[elements[container].parent] += weight / 2
    if not scores:
        return set()
    densest = elements[max(scores, key=scores.get)]
    sibling_key = (densest.tag, densest.classes, densest.parent)
    include_siblings = densest.classes or densest.tag == "section"
    sections = (
        [
            element
            for element in elements
            if (element.tag, element.classes, element.parent) == sibling_key
        ]
        if include_siblings
        else [densest]
    )
    return {
        index
        for element in sections
        for index in range(len(blocks))[element.first : element.stop]
    }


def _extract_block_features(
    blocks: list[TextBlock], elements: list[BlockElement]
) -> list[BlockFeatures]:
    """Compute the feature vector of each block.

    ``is_insert`` flags text in a styled ``div`` when the article otherwise uses paragraphs. An ``h1`` just above
    the article counts as its title only if the article has no ``h1``; otherwise it is assumed to be the site name.
    """
    main_indices = _find_single_article_blocks(
        blocks, elements
    ) or _find_densest_blocks(blocks, elements)
    start = min(main_indices, default=0)
    length_by_tag = Counter()
    for index in main_indices:
        length_by_tag[elements[blocks[index].box].tag] += len(blocks[index].text)
    uses_paragraphs = length_by_tag["p"] > length_by_tag["div"]
    title_range = range(start if length_by_tag["h1"] else start - 2, start + 3)
    return [
        BlockFeatures(
            bias=1,
            log_words=min(math.log1p(len(block.text) / 6), 4),
            ends_sentence=block.text.endswith(_SENTENCE_TERMINATORS),
            is_paragraph=elements[block.box].tag in PARAGRAPH_TAGS,
            is_title=elements[block.box].tag == "h1" and index in title_range,
            link_share=block.link_share,
            reads_like_notice=len(block.text) < _MAX_NOTICE_CHARS
            and bool(_NOTICE_PATTERN.search(block.text.lower())),
            in_densest_box=index in main_indices,
            is_insert=uses_paragraphs and elements[block.box].is_styled_apart,
        )
        for index, block in enumerate(blocks)
    ]


def _content_log_odds(
    blocks: list[TextBlock], elements: list[BlockElement], costs: BlockCosts
) -> list[float]:
    """Return each block's log odds of being content.

    An ``article`` element is more specific than an enclosing ``main``, whose other blocks are treated as NEUTRAL.
    """
    article_span = _find_single_article_blocks(blocks, elements) or range(len(blocks))
    zones = [
        NEUTRAL if block.zone == ARTICLE and i not in article_span else block.zone
        for i, block in enumerate(blocks)
    ]
    featurized = list(zip(_extract_block_features(blocks, elements), zones))
    has_article_markup = any(
        features.in_densest_box and zone == ARTICLE for features, zone in featurized
    )
    zone_log_odds = (
        costs.beside_article * has_article_markup,
        costs.in_article,
        costs.in_furniture,
        costs.in_furniture,
    )
    return [
        zone_log_odds[zone] + sum(map(mul, costs.weights, features))
        for features, zone in featurized
    ]


def _build_smoothness_edges(
    blocks: list[TextBlock], elements: list[BlockElement], sibling_capacity: float
) -> list[Edge]:
    """Connect each block to the previous block, and at half capacity to its previous sibling if not adjacent.

    Capacity between consecutive blocks decreases with DOM distance, and a class change adds two to that distance.
    """
    edges, last_child = [], {}
    for index, block in enumerate(blocks):
        if index:
            class_changed = (
                elements[block.box].classes != elements[blocks[index - 1].box].classes
            )
            edges.append(
                (
                    index - 1,
                    index,
                    round(
                        sibling_capacity / (max(block.steps - 1, 1) + 2 * class_changed)
                    ),
                )
            )
        parent = elements[block.box].parent
        if last_child.get(parent, index) < index - 1:
            edges.append((last_child[parent], index, round(sibling_capacity / 2)))
        last_child[parent] = index
    return edges


def minimum_cut(terminal_capacities: list[int], edges: list[Edge]) -> set[int]:
    """Return the smallest source side of a minimum cut, using max flow with shortest augmenting paths.

    ``terminal_capacities`` gives each vertex's capacity from the source if positive, or to the sink if negative.
    Edges are undirected. Vertices visited by a failed search can never reach the sink, so later searches skip them.
    """
    excess = list(terminal_capacities)
    source_side = set()
    residual = [Counter() for _ in terminal_capacities]
    for left, right, capacity in edges:
        residual[left][right] += capacity
        residual[right][left] += capacity

    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            predecessors, queue = {start: start}, [start]
            for vertex in queue:
                if excess[vertex] < 0:
                    break
                for neighbour, capacity in residual[vertex].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and neighbour not in source_side
                    ):
                        predecessors[neighbour] = vertex
                        queue.append(neighbour)
            else:
                source_side.update(queue)
                break
            end, path = vertex, []
            while vertex != start:
                path.append((predecessors[vertex], vertex))
                vertex = predecessors[vertex]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[left][right] for left, right in path)
            )
            excess[start] -= flow
            excess[end] += flow
            for left, right in path:
                residual[left][right] -= flow
                residual[right][left] += flow
    return source_side
