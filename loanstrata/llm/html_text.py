"""Main text extraction from web pages by minimum-cut labelling of their blocks.

A classifier gives each block its log-odds of being content, which become its edge capacity from the source or to
the sink. Smoothness edges penalize different labels on adjacent blocks and on blocks that are close in the document
tree. Maximum flow then finds the minimum-cost labelling of the whole page, which keeps short lines inside the
article and drops isolated sentences inside menus.

The classifier uses only shallow text and layout features. It is trained on blocks whose markup identifies their
region, and generalizes to pages without such markup.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.concurrency import repartition_small_scan
from loanstrata.llm.html_blocks import HEADING_TAGS, Block, Element, Region, page_blocks
from loanstrata.llm.min_cut import source_side
from loanstrata.llm.rows import sanitize_text
from loanstrata.llm.workers import chunked_udf

# Prior weight of each block feature. Training starts from these weights and regularizes towards them.
_PRIOR_WEIGHTS = {
    "constant": -3.0,
    "length": 4.0,
    "link_share": -5.0,
    "ends_sentence": 1.0,
    "is_paragraph": 0.7,
    "is_heading": 1.2,
    "container_share": 2.5,
    "has_notice_words": -3.5,
}
# Cap on the effective sample size, in blocks, weighed against the prior. Blocks of one template are highly correlated.
_EVIDENCE = 100

_PARAGRAPH_TAGS = frozenset(["p", "blockquote", "pre"])
_TEXT_TAGS = _PARAGRAPH_TAGS | HEADING_TAGS | {"li", "ul", "ol", "dd", "dt", "dl"}
_SENTENCE_ENDS = tuple('.!?:…"”»。！？')
_NOTICE_WORDS = re.compile(
    "©|cookies|rights reserved|privacy policy|newsletter|sign in|log in|advertisement|sponsored"
)
_NOTICE_CHARS = 200

# Log-odds and capacities are scaled by 100. The classifier (shape) score is clamped so that markup overrides it,
# except that a run of link-only blocks can still be dropped from an article.
_MOST_FOR_SHAPE = 300
_LEAST_FOR_SHAPE = -200
_LESS_FOR_LINKS = 150
_IN_CONTENT = 250
_IN_BOILERPLATE = -900
_BESIDE_CONTENT = -450
_NEIGHBOURS = 25
_SAME_CONTAINER = 90
_NESTED_CONTAINERS = 40


@dataclass(frozen=True)
class BlockModel:
    """Logistic regression model that predicts whether a block is content from its features."""

    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS.values())

    @classmethod
    def fit(
        cls, pages: DataFrame, html_column: str = "html", sample_pages: int = 1000
    ) -> "BlockModel":
        """Fit on about `sample_pages` distinct pages, sampled by hash. Fall back to the prior if no block is labelled.

        Spark counts the blocks per combination of rounded features and label, and only those counts are collected.
        """

        def extract_examples(batch: pa.Array) -> pa.Array:
            return pa.array(
                [list(_extract_training_examples(page)) for page in batch.to_pylist()],
                pa.list_(pa.list_(pa.float64())),
            )

        html_df = pages.select(sanitize_text(html_column).alias("html"))
        sample_df = html_df.filter(
            F.pmod(F.xxhash64("html"), F.lit(max(1, pages.count()))) < sample_pages
        ).distinct()
        example = F.explode(
            chunked_udf(pages.sparkSession, extract_examples, "array<array<double>>")(
                "html"
            )
        )
        example_counts = sorted(
            sample_df.select(example.alias("example"))
            .groupBy("example")
            .count()
            .collect()
        )
        if not example_counts:
            return cls()
        examples = np.array([row[0] for row in example_counts])
        counts = np.array([row[1] for row in example_counts])
        features = examples[:, :-1]
        labels = examples[:, -1]
        counts = counts * min(1, _EVIDENCE / counts.sum())
        weights = prior = np.array(cls().weights)
        # This fixed bound on the Hessian (Böhning and Lindsay, 1988) guarantees that updates never overshoot.
        inv_hessian_bound = np.linalg.inv(
            features.T * counts @ features / 4 + np.eye(len(prior))
        )
        for _ in range(200):
            residuals = labels - 1 / (1 + np.exp(-features @ weights))
            weights = weights + inv_hessian_bound @ (
                features.T @ (counts * residuals) - (weights - prior)
            )
        return cls(tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, model: BlockModel | None = None, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's content blocks in document order, one per line.

    If no `model` is given, one is fitted on `pages`. Null pages and pages without content get an empty string.
    """
    model = model or BlockModel.fit(pages, html_column)

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, model) for page in batch.to_pylist()], pa.string()
        )

    text = chunked_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_text(html_column)
    )
    return repartition_small_scan(pages).withColumn("text", text)


def main_text(page: str, model: BlockModel) -> str:
    """Return the text of the page's blocks that the minimum cut labels as content."""
    blocks = page_blocks(page)
    containers = [_find_container(block) for block in blocks]
    content_indices = source_side(
        _log_odds(blocks, containers, model), _smoothness_edges(containers)
    )
    return "\n".join(blocks[index].text for index in sorted(content_indices))


def _find_container(block: Block) -> Element:
    """Return the block's nearest enclosing layout element, skipping paragraphs, headings and lists."""
    element = block.element
    while element.tag in _TEXT_TAGS:
        element = element.parent
    return element


def _extract_features(
    blocks: list[Block], containers: list[Element]
) -> Iterator[tuple[float, ...]]:
    """Yield each block's feature vector in `_PRIOR_WEIGHTS` order, with all values in [0, 1]."""
    non_link_chars: Counter[Element] = Counter()
    for block, container in zip(blocks, containers, strict=True):
        non_link_chars[container] += len(block.text) * (1 - block.link_share)
    page_chars = non_link_chars.total() or 1
    for block, container in zip(blocks, containers, strict=True):
        text, tag = block.text, block.element.tag
        yield (
            1.0,
            min(1.0, math.log1p(len(text) / 10) / 4),
            block.link_share,
            float(text.endswith(_SENTENCE_ENDS)),
            float(tag in _PARAGRAPH_TAGS),
            float(tag in HEADING_TAGS),
            non_link_chars[container] / page_chars,
            float(
                len(text) < _NOTICE_CHARS and bool(_NOTICE_WORDS.search(text.lower()))
            ),
        )


def _extract_training_examples(page: str) -> Iterator[list[float]]:
    """Yield the rounded features, followed by the label, of each block that is labelled by its markup."""
    blocks = page_blocks(page)
    for block, features in zip(
        blocks,
        _extract_features(blocks, [_find_container(block) for block in blocks]),
        strict=True,
    ):
        if block.element.region is not Region.UNMARKED:
            yield [
                *(round(value, 1) for value in features),
                float(block.element.region is Region.CONTENT),
            ]


def _log_odds(
    blocks: list[Block], containers: list[Element], model: BlockModel
) -> list[int]:
    """Sum each block's classifier and markup scores. The unmarked penalty grows with the share of marked content."""
    content_chars = sum(
        len(block.text) for block in blocks if block.element.region is Region.CONTENT
    )
    unmarked_chars = sum(
        len(block.text) for block in blocks if block.element.region is Region.UNMARKED
    )
    unmarked_score = _BESIDE_CONTENT * min(
        1, 3 * content_chars / (content_chars + unmarked_chars or 1)
    )
    region_scores = {
        Region.CONTENT: _IN_CONTENT,
        Region.BOILERPLATE: _IN_BOILERPLATE,
        Region.UNMARKED: unmarked_score,
    }
    log_odds = []
    for block, features in zip(
        blocks, _extract_features(blocks, containers), strict=True
    ):
        model_score = 100 * sum(map(float.__mul__, model.weights, features))
        min_score = _LEAST_FOR_SHAPE - _LESS_FOR_LINKS * block.link_share
        log_odds.append(
            round(
                max(min_score, min(_MOST_FOR_SHAPE, model_score))
                + region_scores[block.element.region]
            )
        )
    return log_odds


def _smoothness_edges(containers: list[Element]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to its predecessor, and to the last block in its container (or else the parent)."""
    last_index: dict[Element | None, int] = {}
    for index, container in enumerate(containers):
        if index:
            yield index - 1, index, _NEIGHBOURS
        if container in last_index:
            yield last_index[container], index, _SAME_CONTAINER
        elif container.parent in last_index:
            yield last_index[container.parent], index, _NESTED_CONTAINERS
        last_index[container] = index
