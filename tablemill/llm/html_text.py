"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words score positive and tags negative, so the best contiguous span has a lot of text and little markup. Weights are
learned from labelled pages as the log odds that a token belongs to the main text. Sequence features describe a token's
context of tags, words and link words, such as ``<li> link words </a>``. Element features describe its enclosing
elements: the words in their class names, and tag names such as ``footer``. Sequence features normalize all container
tags to ``div``, so they generalize to pages without semantic markup.

A page is labelled using its known main text, falling back to its ``article`` or ``main`` element.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.llm.frames import PassthroughColumns
from tablemill.llm.html_tokens import CLASS_FEATURE_PREFIX, Element, Page

Weights = Mapping[str, float]

MAX_WEIGHTS = 200_000

_COUNTS = "feature string, is_mark boolean, inside bigint, outside bigint"
_ANY_WORDS_FEATURE = "any words"
# Sequence features are weaker evidence than element features that are consistent across pages, so they are capped lower.
_MOST_BY_SEQUENCE, _MOST_BY_MARK = 3.0, 8.0
_LEAST_WORD, _LEAST_TAG = 1e-9, -1e-3
# Default weights for tokens unseen in training: words, block-level tags and all other tags.
_UNSEEN_WORD = 1.0
_UNSEEN_BLOCK_TAG = -0.25
_UNSEEN_TAG = -0.05
# Elements whose class weights sum to this or less are treated as boilerplate (e.g. ads), even inside the main text.
_BOILERPLATE_WEIGHT = -3.0


def learn_weights(
    pages: DataFrame, main_text: Column | None = None, max_weights: int = MAX_WEIGHTS
) -> Weights:
    """Learn feature weights from all pages that can be labelled.

    ``main_text`` is a nullable column with each page's ground-truth text. Pages with neither ground truth nor a
    landmark element are skipped. The model keeps the ``max_weights`` most frequent features, breaking ties by name.
    """
    known_text = F.lit(None).cast("string") if main_text is None else main_text
    counts_df = pages.select(
        _html_or_empty().alias("html"), known_text.alias("known")
    ).mapInArrow(_count_features, _COUNTS)
    totals_df = counts_df.groupBy("feature", "is_mark").agg(
        *[F.sum(label).alias(label) for label in ("inside", "outside")]
    )
    top_features = (
        totals_df.orderBy((F.col("inside") + F.col("outside")).desc(), "feature")
        .limit(max_weights)
        .collect()
    )
    log_odds = {
        feature: math.log((inside + 0.5) / (outside + 0.5))
        for feature, _, inside, outside in top_features
    }

    def compute_weight(feature: str, is_element_feature: bool) -> float:
        baseline, limit = (
            (log_odds.get(_ANY_WORDS_FEATURE, 0), _MOST_BY_MARK)
            if is_element_feature
            else (0, _MOST_BY_SEQUENCE)
        )
        return max(-limit, min(log_odds[feature] - baseline, limit))

    return {
        feature: compute_weight(feature, is_element_feature)
        for feature, is_element_feature, *_ in top_features
    }


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column extracted from each page's full ``html``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Pages that are null, empty or contain only menus and forms yield an empty string. Ties go to the first span. Rows
    are processed independently, including duplicates, and empty input produces empty output.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(markup.as_py(), weights) for markup in html_batch],
            pa.string(),
        )

    passthrough = PassthroughColumns(pages)
    return passthrough.unload(
        passthrough.load(
            F.arrow_udf(extract, "string")(_html_or_empty()).alias("text")
        ),
        "text",
    )


def extract_page_text(markup: str, weights: Weights) -> str:
    """Return the text of the highest-scoring contiguous span, after removing any boilerplate inside it."""

    def is_boilerplate(element: Element) -> bool:
        class_weights = (
            weights.get(feature, 0)
            for feature in element.marks
            if feature.startswith(CLASS_FEATURE_PREFIX)
        )
        return element.is_aside or sum(class_weights) <= _BOILERPLATE_WEIGHT

    page = Page(markup)
    return page.text_of(
        page.without(is_boilerplate, find_max_subarray(score_tokens(page, weights)))
    )


def score_tokens(page: Page, weights: Weights) -> Iterator[float]:
    """Yield a score per token: positive and proportional to word count for text, negative for tags."""
    deltas = [0.0] * (len(page.tokens) + 1)
    for element in page.elements:
        if element_weight := sum(weights.get(feature, 0) for feature in element.marks):
            deltas[element.first] += element_weight
            deltas[element.end] -= element_weight
    for token, context, enclosing_weight in zip(
        page.tokens, page.contexts(), accumulate(deltas)
    ):
        default_weight = (
            _UNSEEN_WORD
            if token.n_words
            else _UNSEEN_BLOCK_TAG if token.breaks_block else _UNSEEN_TAG
        )
        log_odds = enclosing_weight + weights.get(
            context, weights.get(token.symbol, default_weight)
        )
        yield (
            token.n_words * max(log_odds, _LEAST_WORD)
            if token.n_words or not context
            else min(log_odds, _LEAST_TAG)
        )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first, shortest maximum-sum subarray (Kadane's algorithm), or an empty range if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = range(start, index + 1)
            best_sum = current_sum
    return best_span


def _html_or_empty() -> Column:
    return F.coalesce("html", F.lit(""))


def _labelled_token_indices(page: Page, known_text: str | None) -> set[int]:
    """Return the token indices from the first to the last word of the labelled text, excluding boilerplate."""
    if known_text is None:
        landmark = page.landmark()
        matches = (index in landmark for index in range(len(page.tokens)))
    else:
        known_text = " ".join(known_text.split())
        matches = (" ".join(token.text.split()) in known_text for token in page.tokens)
    span = find_max_subarray(
        token.n_words if is_match else -token.n_words
        for token, is_match in zip(page.tokens, matches)
    )
    return set(page.without(lambda element: element.is_aside, span))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count sequence features once per token, and element features once per text token in the element."""
    for batch in batches:
        sequence_counts = (Counter(), Counter())
        element_counts = (Counter(), Counter())
        for markup, known_text in zip(batch["html"], batch["known"]):
            page = Page(markup.as_py())
            if not (
                content_indices := _labelled_token_indices(page, known_text.as_py())
            ):
                continue
            labels = [index not in content_indices for index in range(len(page.tokens))]
            for token, context, label in zip(page.tokens, page.contexts(), labels):
                if context:
                    sequence_counts[label][context] += 1
                    sequence_counts[label][token.symbol] += 1
            for label, counter in enumerate(element_counts):
                prefix_sums = [
                    0,
                    *accumulate(
                        token.n_words > 0 and token_label == label
                        for token, token_label in zip(page.tokens, labels)
                    ),
                ]
                counter[_ANY_WORDS_FEATURE] += prefix_sums[-1]
                for element in page.elements:
                    for feature in element.marks:
                        counter[feature] += (
                            prefix_sums[element.end] - prefix_sums[element.first]
                        )
        for is_element_feature, (inside, outside) in (
            (False, sequence_counts),
            (True, element_counts),
        ):
            if rows := [
                (feature, is_element_feature, inside[feature], outside[feature])
                for feature in inside + outside
            ]:
                yield pa.record_batch(
                    list(zip(*rows)), ["feature", "is_mark", "inside", "outside"]
                )
