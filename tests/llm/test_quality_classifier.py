"""Test the quality classifier against a NumPy reference implementation and check its held-out accuracy."""

import numpy as np
import pytest

from tablemill.llm import queries
from tablemill.llm.quality_classifier import (
    FEATURES,
    Shrinkage,
    classify_quality,
    fit_quality_model,
    with_features,
)
from tablemill.sources.artifacts import load_state, save_state
from tablemill.sources.storage import Snapshots
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    make_document_rows,
    split_words,
)
from tests.llm.test_quality import expected_counts
from tests.support import assert_rows, to_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
# The low-quality texts are deliberately only slightly corrupted so that the classes overlap.
HIGH_QUALITY_ROWS = make_document_rows(
    [
        generate_text(seed, 20 + 3 * seed).replace("a", "a#", seed % 3)
        for seed in range(60)
    ]
)
LOW_QUALITY_ROWS = make_document_rows(
    [
        generate_text(-seed, 30 + seed).replace("a", "a#", seed % 5)
        + " X 1" * (seed % 3)
        for seed in range(30)
    ],
    100,
)
ROWS = HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS
KNOWN_LABELS = (
    [(row[0], 1) for row in HIGH_QUALITY_ROWS[:50]]
    + [(row[0], 0) for row in LOW_QUALITY_ROWS[:25]]
    + [(9003, 1), (0, 0)]
)
EDGE_CASE_LABELS = [(1, 1), (None, 0), (55, None), (56, 7), (12345, 0)]


def reference_features(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeated, _ = expected_counts(text)
    words = split_words(text)
    n_lines = sum(bool(split_words(line)) for line in (text or "").split("\n"))
    n_upper = sum(map(str.isupper, words))
    n_letterless = sum(not any(map(str.isalpha, word)) for word in words)
    ratios = np.array(
        [
            n_words,
            word_chars,
            n_words,
            n_symbols,
            n_upper,
            n_letterless,
            n_dup_lines,
            n_repeated,
        ]
    )
    ratios = ratios / np.maximum(
        [1, n_words, n_lines, word_chars, n_words, n_words, n_lines, n_words], 1
    )
    return np.hstack([np.log1p(ratios[:3]), np.arcsin(np.sqrt(ratios[3:]))])


def expected_scores(rows, labels, shrinkage):
    features = np.array([reference_features(row[1]) for row in rows])
    samples_by_class = [
        features[[(row[0], quality) in labels for row in rows]] for quality in (0, 1)
    ]
    scatter_matrices = [
        len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class
    ]
    n_samples = sum(map(len, samples_by_class))
    log_joint = []
    for samples, class_scatter in zip(samples_by_class, scatter_matrices):
        blended_cov = np.average(
            [class_scatter, sum(scatter_matrices)],
            0,
            [1 - shrinkage.pooled, shrinkage.pooled],
        )
        blended_cov /= len(samples) + shrinkage.pooled * (n_samples - len(samples))
        is_diagonal = np.eye(len(FEATURES), dtype=bool)
        covariance = np.where(
            is_diagonal,
            blended_cov + shrinkage.floor,
            (1 - shrinkage.diagonal) * blended_cov,
        )
        centered = features - samples.mean(axis=0)
        squared_mahalanobis = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        log_joint.append(
            np.log(len(samples) + 1)
            - (squared_mahalanobis + np.linalg.slogdet(covariance)[1]) / 2
        )
    return list(
        zip(
            (row[0] for row in rows),
            np.exp(log_joint[1] - np.logaddexp(*log_joint)).tolist(),
        )
    )


@pytest.mark.parametrize(
    "shrinkage", [Shrinkage(), Shrinkage(pooled=0.9, diagonal=0.5, floor=0.01)]
)
def test_scores_match_reference(documents, frame, shrinkage):
    expected = expected_scores(ROWS, KNOWN_LABELS, shrinkage)
    assert sum(0.01 < score < 0.99 for _, score in expected) > 5
    assert_rows(
        classify_quality(
            documents(ROWS),
            frame(LABEL_SCHEMA, KNOWN_LABELS + EDGE_CASE_LABELS),
            shrinkage,
        ),
        expected,
        1e-7,
    )


def test_reloaded_model_scores_depend_only_on_text(documents, frame, location):
    save_state(
        fit_quality_model(
            with_features(documents(ROWS)), frame(LABEL_SCHEMA, KNOWN_LABELS)
        ),
        Snapshots(location),
    )
    new_metadata_df = documents(
        make_document_rows([row[1] for row in ROWS], 500, lang="xx", source="elsewhere")
    )
    scored_df = load_state(Snapshots(location)).score(new_metadata_df)
    expected = [score for _, score in expected_scores(ROWS, KNOWN_LABELS, Shrinkage())]
    assert scored_df.columns == [*new_metadata_df.columns, "score"]
    assert_rows(scored_df.select("doc_id", "score"), enumerate(expected, 500), 1e-7)


@pytest.mark.parametrize("labels, prior", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(documents, frame, labels, prior):
    assert_rows(
        classify_quality(documents(HIGH_QUALITY_ROWS[:3]), frame(LABEL_SCHEMA, labels)),
        [(0, prior), (1, prior), (2, prior)],
    )


def test_fits_with_one_example_per_class(documents, frame):
    scores = dict(
        to_sorted_rows(
            classify_quality(
                documents([HIGH_QUALITY_ROWS[0], LOW_QUALITY_ROWS[4]]),
                frame(LABEL_SCHEMA, [(0, 1), (104, 0)]),
            )
        )
    )
    assert scores[0] > 0.99 and scores[104] < 0.01


def test_predicts_held_out_labels(spark, sf_dir):
    labelled_df = queries.quality_scores(spark, sf_dir).join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1


def test_empty_input_returns_no_rows(documents, frame):
    assert (
        classify_quality(documents([]), frame(LABEL_SCHEMA, KNOWN_LABELS)).collect()
        == []
    )
