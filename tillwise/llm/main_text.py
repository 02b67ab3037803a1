"""Extract the main text of web pages using a graphical model over each page's DOM block tree."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
)
from tillwise.llm.corpus import balanced_sample, sanitize_text
from tillwise.llm.dom import Page, Role, parse_page
from tillwise.llm.tree_model import UNLABELLED, Forest, TreeModel

MAX_PAGES = 400
MAX_PAGE_CHARS = 100_000

# Prior model: feature weights (positive values favour content) and parent-child label coupling.
_PRIOR_WEIGHTS = {
    "any": -1.5,
    "paragraph": 0.5,
    "heading": 0.5,
    "long_text": 1.0,
    "in_core": 3.0,
    "leads_into_core": 3.0,
    "in_article": 3.5,
    "beside_article": -5.0,
    "in_main": 0.5,
    "in_named_content": 1.0,
    "in_link_list": -12.0,
    "in_furniture": -16.0,
}
PRIOR = TreeModel(
    np.array(list(_PRIOR_WEIGHTS.values())), np.tile(np.eye(2), (len(Role), 1, 1))
)

_LONG_TEXT_CHARS = 100
_LINK_DENSITY_THRESHOLD = 0.7
_HEADLINED = 5
_HEADINGS = (Role.HEADING, Role.HEADLINE)


class _Blocks(NamedTuple):
    """Concatenated nodes of a batch of pages. Character and link counts exclude descendants."""

    forest: Forest
    offsets: np.ndarray
    roles: np.ndarray
    plain_chars: np.ndarray
    link_chars: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Page]) -> "_Blocks":
        offsets = lengths_to_offsets([len(page.nodes) for page in pages])
        parents, depths, roles = np.array(
            [node for page in pages for node in page.nodes]
        ).T
        fragments = [
            (offset + node, len(text.strip()), is_link)
            for page, offset in zip(pages, offsets.tolist())
            for node, text, is_link, _ in page.pieces
        ]
        nodes, char_counts, link_flags = np.array(fragments, np.int64).reshape(-1, 3).T
        fragment_counts = (
            char_counts * (1 - link_flags),
            char_counts * link_flags,
            link_flags,
        )
        node_totals = [
            np.bincount(nodes, counts, len(roles)) for counts in fragment_counts
        ]
        forest = Forest(parents + offsets[offsets_to_parent_indices(offsets)], depths)
        return cls(forest, offsets, roles, *node_totals)

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first top-scoring node, if its score is positive."""
        top_nodes = np.lexsort((-scores, offsets_to_parent_indices(self.offsets)))[
            self.offsets[:-1]
        ]
        return (np.bincount(top_nodes, minlength=len(scores)) > 0) & (scores > 0)

    def page_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the page-level sum of ``values`` for each node."""
        page_indices = offsets_to_parent_indices(self.offsets)
        return np.bincount(page_indices, values)[page_indices]


def _is_boilerplate(blocks: _Blocks) -> np.ndarray:
    """Return a mask of boilerplate nodes such as menus, ads and headers.

    Containers that have a boilerplate name but wrap the article are exempt, as are headings in the
    article's own header.
    """
    roles = blocks.roles
    subtree_sums = blocks.forest.subtree_sums
    within = blocks.forest.within
    has_most_text = 2 * subtree_sums(blocks.plain_chars) > blocks.page_sums(
        blocks.plain_chars
    )
    has_article = has_most_text & (subtree_sums(roles == Role.PARAGRAPH) > 1) | (
        subtree_sums(roles == Role.ARTICLE) > 0
    )
    wraps_content = (subtree_sums(roles == Role.MAIN) > 0) | (
        subtree_sums(roles == Role.HEADLINE) > 0
    ) & has_article
    in_content = within(np.isin(roles, [Role.ARTICLE, Role.MAIN, Role.NAMED_CONTENT]))
    in_header = within((roles == Role.HEADER) & ~wraps_content) & ~(
        in_content & np.isin(roles, _HEADINGS)
    )
    return (
        within(
            (roles == Role.FURNITURE) | (roles == Role.NAMED_FURNITURE) & ~wraps_content
        )
        | in_header
    )


def _find_core_containers(blocks: _Blocks, content_chars: np.ndarray) -> np.ndarray:
    """Find each page's container with the most text, giving direct child containers half weight.

    A container with a single text block is treated as a wrapper unless it is at the top level.
    Containers with a headline get a score boost so that long comment sections do not outrank them.
    """
    forest, roles = blocks.forest, blocks.roles
    has_text = blocks.plain_chars + blocks.link_chars > 0
    text_block_counts = forest.subtree_sums(has_text)
    spans_page = text_block_counts == blocks.page_sums(has_text)
    is_container = (roles == Role.CONTAINER) & (
        (text_block_counts > 1) | spans_page[forest.parents]
    )
    containers = forest.nearest(
        is_container | (roles >= Role.ARTICLE) & (roles != Role.HEADER)
    )
    parent_containers = containers[forest.parents[containers]]
    direct_chars, nested_chars = (
        np.bincount(indices, content_chars, len(content_chars))
        for indices in (containers, parent_containers)
    )
    has_headline = (
        np.bincount(
            containers, content_chars * (roles == Role.HEADLINE), len(content_chars)
        )
        > 0
    )
    return blocks.best_of_page(
        (direct_chars + nested_chars / 2)
        * np.where(has_headline & ~spans_page, _HEADLINED, 1)
    )


def _find_main_articles(
    blocks: _Blocks, in_boilerplate: np.ndarray, is_core: np.ndarray
) -> np.ndarray:
    """Find each page's ``article`` element with the headline, falling back to the longest one.

    If the headline is elsewhere on the page, an article much shorter than the core container is
    treated as a teaser or comment and skipped.
    """
    content_chars = blocks.plain_chars * ~in_boilerplate
    subtree_sums = blocks.forest.subtree_sums
    is_headline = (blocks.roles == Role.HEADLINE) & ~in_boilerplate
    subtree_chars = subtree_sums(content_chars)
    scores = (
        1
        + subtree_chars
        + (subtree_sums(is_headline) > 0) * (1 + blocks.page_sums(content_chars))
    )
    is_teaser = (blocks.page_sums(is_headline) > 0) & (
        2 * scores < blocks.page_sums(subtree_chars * is_core)
    )
    return blocks.best_of_page(
        scores * (blocks.roles == Role.ARTICLE) * ~(in_boilerplate | is_teaser)
    )


def _compute_features(blocks: _Blocks) -> dict[str, np.ndarray]:
    forest = blocks.forest
    roles = blocks.roles
    subtree_sums = blocks.forest.subtree_sums
    in_boilerplate = _is_boilerplate(blocks)
    is_core = _find_core_containers(blocks, blocks.plain_chars * ~in_boilerplate)
    is_main_article = _find_main_articles(blocks, in_boilerplate, is_core)
    in_article = forest.within(is_main_article)
    is_heading = np.isin(roles, _HEADINGS)
    link_density = subtree_sums(blocks.link_chars) / (
        1 + subtree_sums(blocks.link_chars + blocks.plain_chars)
    )
    is_link_list = (link_density > _LINK_DENSITY_THRESHOLD) & (
        subtree_sums(blocks.links) > 1
    )
    is_core_parent = np.bincount(forest.parents, is_core, len(is_core)) > 0
    return {
        "any": np.ones(len(roles), bool),
        "paragraph": roles == Role.PARAGRAPH,
        "heading": is_heading,
        "long_text": blocks.plain_chars >= _LONG_TEXT_CHARS,
        "in_core": forest.within(is_core),
        "leads_into_core": is_core_parent[forest.parents]
        & (is_heading | (roles == Role.PARAGRAPH)),
        "in_article": in_article,
        "beside_article": (blocks.page_sums(is_main_article) > 0) & ~in_article,
        "in_main": forest.within(roles == Role.MAIN),
        "in_named_content": forest.within(roles == Role.NAMED_CONTENT),
        "in_link_list": forest.within(
            is_link_list & (subtree_sums(is_core | is_main_article) == 0)
        ),
        "in_furniture": in_boilerplate,
    }


def _build_feature_matrix(blocks: _Blocks) -> np.ndarray:
    features = _compute_features(blocks)
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS]).astype(float)


def _label_by_landmarks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = [parse_page(html) for html in batch["html"].to_pylist()]
        blocks = _Blocks.of(pages)
        features = _compute_features(blocks)
        is_content = (
            features["in_article"]
            & ~features["in_furniture"]
            & ~features["in_link_list"]
        )
        texts = [
            [text for node, text in page.blocks().items() if is_content[offset + node]]
            for page, offset in zip(pages, blocks.offsets)
        ]
        yield batch.append_column("blocks", pa.array(texts, pa.list_(pa.string())))


def sample_landmark_examples(
    pages: DataFrame, max_pages: int = MAX_PAGES, max_page_chars: int = MAX_PAGE_CHARS
) -> DataFrame:
    """Sample pages with an ``article`` element and derive training labels from that markup.

    Blocks inside the ``article`` element are labelled as content, except for boilerplate and link
    lists. Pages whose only articles are teasers would have no content blocks and are dropped.
    """
    article_pages = pages.select(
        sanitize_text("html"), F.lit(True).alias("marked")
    ).filter(
        F.col("html").rlike(r"(?i)<article\b") & (F.length("html") <= max_page_chars)
    )
    sample = balanced_sample(article_pages, "marked", "html", max_pages, seed=0).select(
        "html"
    )
    labelled_pages = sample.mapInArrow(
        _label_by_landmarks, "html string, blocks array<string>"
    )
    return labelled_pages.filter(F.size("blocks") > 0)


def train_content_model(
    labelled_pages: DataFrame,
    max_pages: int = MAX_PAGES,
    max_page_chars: int = MAX_PAGE_CHARS,
    prior: TreeModel = PRIOR,
    prior_variance: float = 0.02,
    steps: int = 40,
) -> TreeModel:
    """Train the content model on ``html`` and ``blocks``, the texts of each page's content blocks.

    Training uses at most ``max_pages`` pages of up to ``max_page_chars`` characters. Each page is
    augmented with a copy whose landmark and name-based roles are masked, so the model also learns
    from structure alone. Rows with nulls are skipped. Returns the prior if no rows remain.
    """
    valid_pages = (
        labelled_pages.select("html", "blocks")
        .dropna()
        .filter(F.length("html") <= max_page_chars)
    )
    sample = (
        valid_pages.orderBy(F.xxhash64("html", "blocks")).limit(max_pages).collect()
    )
    if not sample:
        return prior
    pages = [parse_page(html) for html, _ in sample]
    labels = []
    for page, content_texts in zip(pages, (set(texts) for _, texts in sample)):
        node_labels = {
            node: int(text in content_texts) for node, text in page.blocks().items()
        }
        labels += [node_labels.get(node, UNLABELLED) for node in range(len(page.nodes))]
    blocks = _Blocks.of(pages * 2)
    masked_roles = blocks.roles[len(labels) :]
    masked_roles[masked_roles >= Role.ARTICLE] = Role.CONTAINER
    features = _build_feature_matrix(blocks)
    labels = np.array(labels * 2)
    return prior.fitted(
        blocks.forest, features, blocks.roles, labels, steps, prior_variance
    )


def _extract(
    batches: Iterable[pa.RecordBatch], model: TreeModel
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "html"):
        pages = [parse_page(html) for html in batch["html"].to_pylist()]
        blocks = _Blocks.of(pages)
        content_probs, _ = model.infer(
            blocks.forest, _build_feature_matrix(blocks), blocks.roles
        )
        content_masks = np.split(content_probs > 0.5, blocks.offsets[1:-1])
        texts = pa.array(
            [page.text_of(mask) for page, mask in zip(pages, content_masks)],
            pa.string(),
        )
        yield batch.drop_columns("html").append_column("text", texts)


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each row, without a shuffle.

    The text contains all blocks with a content probability above 0.5, in document order, with
    character references decoded and whitespace collapsed. Null, empty or contentless pages yield an
    empty string. Malformed markup is repaired, and there is no limit on page length or depth. Null
    and duplicate ids and URLs are preserved, empty input yields empty output, and other columns are
    ignored.
    """
    columns = (
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    return pages.select(*columns).mapInArrow(
        partial(_extract, model=model), "page_id bigint, url string, text string"
    )
