"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words score positively and tags negatively, using weights learned from labelled pages. A single
linear scan finds the contiguous segment with the highest total score, whose text is the article
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
2009).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from palmares.llm.columns import null_to_empty
from palmares.llm.markup import BLOCK_TAGS, plain_text
from palmares.llm.page_features import (
    ARTICLE,
    BESIDE_ARTICLE,
    BESIDE_CORE,
    CORE,
    Item,
    extract_page_features,
)
from palmares.llm.segments import best_segment

# Prior probability that a token is content, by page region. Used for features unseen in training.
_PRIOR_PROBABILITY = {ARTICLE: 0.99, CORE: 0.92, BESIDE_CORE: 0.2, BESIDE_ARTICLE: 0.01}
# The prior's pseudo-count is a fixed number of tokens plus a fraction of the region's tokens, so
# features seen on only a few atypical pages stay close to the prior.
_PRIOR_TOKENS, _PRIOR_SHARE = 200, 0.02
# Penalty for a tag with content probability 0, relative to a word with content probability 1.
_TAG_COST = 3.25

_COUNTS_SCHEMA = {
    "place": "string",
    "kind": "string",
    "is_content": "boolean",
    "n": "long",
}


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature probability that a token is content. Uses only the priors by default."""

    chances: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def score(self, item: Item) -> float:
        """Score each word by P(content), and penalize a tag in proportion to 1 - P(content)."""
        prob = self.chances.get(item.feature) or _PRIOR_PROBABILITY[item.feature[0]]
        return (
            item.count * prob if isinstance(item.token, str) else _TAG_COST * (prob - 1)
        )

    def main_text(self, html: str) -> str:
        items = extract_page_features(html)
        start, stop, _ = best_segment(map(self.score, items))
        if all(
            item.feature[1] == "link text"
            for item in items[start:stop]
            if _has_words(item)
        ):
            return ""
        while start > 0 and not _ends_block(items[start - 1]):
            start -= 1
        while stop < len(items) and not _ends_block(items[stop]):
            stop += 1
        return plain_text(item.token for item in items[start:stop])


def label_by_markup(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Label pages automatically from their article markup, returning ``html`` and ``main_text``.

    The label is empty for pages with no article markup.
    """

    def extract_article_text(page: str) -> str:
        return plain_text(
            item.token
            for item in extract_page_features(page)
            if item.feature[0] == ARTICLE
        )

    return pages.select(
        col(html_col).alias("html"),
        _apply_page_udf(extract_article_text, html_col).alias("main_text"),
    )


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from feature counts over ``html`` and ``main_text`` (one line per block).

    Each page is counted twice, with and without its semantic markup, so the weights generalize to
    pages that lack it. Unlabelled pages are skipped. Only a few dozen features are collected to the
    driver, regardless of the number of pages.
    """
    examples = labelled_pages.select(
        null_to_empty("html").alias("html"), null_to_empty("main_text").alias("label")
    )
    counts = (
        examples.mapInArrow(
            _count_features, ", ".join(map(" ".join, _COUNTS_SCHEMA.items()))
        )
        .groupBy("place", "kind")
        .agg(F.sum(col("n") * col("is_content").cast("int")), F.sum("n"))
        .collect()
    )
    pseudo_counts = dict.fromkeys(_PRIOR_PROBABILITY, _PRIOR_TOKENS)
    for region, _, _, total in sorted(counts):
        pseudo_counts[region] += _PRIOR_SHARE * total
    probs = {
        (region, kind): (n_content + _PRIOR_PROBABILITY[region] * pseudo_counts[region])
        / (n + pseudo_counts[region])
        for region, kind, n_content, n in counts
    }
    return TokenWeights(probs)


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights(), html_col: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks overlapping the best segment, one per line, without boilerplate.

    Character references are decoded and whitespace within a block is collapsed. Null pages and
    pages with only links and boilerplate produce empty text. Malformed HTML is parsed on a
    best-effort basis. Rows are processed independently with no shuffle, regardless of page length
    or duplicates.
    """
    return pages.withColumn("text", _apply_page_udf(weights.main_text, html_col))


def _apply_page_udf(extract: Callable[[str], str], html_col: str) -> Column:
    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py()) for page in pages], pa.string())

    return arrow_udf(extract_batch, "string")(null_to_empty(html_col))


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, str, bool]] = Counter()
    for batch in batches:
        for html, label in zip(batch["html"], batch["label"]):
            label_lines = set(label.as_py().split("\n")) - {""}
            for trust_markup in (True, False) if label_lines else ():
                items = extract_page_features(html.as_py(), trust_markup)
                for item, is_content in zip(items, _label_items(items, label_lines)):
                    counts[*item.feature, is_content] += item.count
    if counts:
        yield pa.record_batch(
            [*map(list, zip(*counts)), [*counts.values()]], names=list(_COUNTS_SCHEMA)
        )


def _label_items(items: Sequence[Item], label_lines: set[str]) -> list[bool]:
    """Label as content the text of blocks in ``label_lines`` and all tags in their overall span."""
    in_label, start = [False] * len(items), 0
    for stop in [
        *(idx for idx, item in enumerate(items) if _ends_block(item)),
        len(items),
    ]:
        if plain_text(item.token for item in items[start:stop]) in label_lines:
            in_label[start:stop] = [True] * (stop - start)
        start = stop + 1
    content_indices = [idx for idx, is_content in enumerate(in_label) if is_content]
    content_span = (
        range(content_indices[0] - 1, content_indices[-1] + 2)
        if content_indices
        else ()
    )
    return [
        in_label[idx] if isinstance(item.token, str) else idx in content_span
        for idx, item in enumerate(items)
    ]


def _has_words(item: Item) -> bool:
    return isinstance(item.token, str) and item.count > 0


def _ends_block(item: Item) -> bool:
    return not isinstance(item.token, str) and item.token.name in BLOCK_TAGS
