"""Test quality counts against a reference, sketches against exact quartiles, and filtering on synthetic low-quality text."""

from collections import Counter

import numpy as np
import pytest

from tablemill.llm.quality import (
    COUNT_COLUMNS,
    SIGNALS,
    SKETCH_RELATIVE_ERROR,
    QualityRules,
    assess_quality,
    drop_low_quality,
    measure,
    estimate_quantiles,
    sketch_signals,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    make_document_rows,
    split_words,
)
from tests.support import assert_rows, to_sorted_rows


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def generate_text_with_symbols(seed):
    return generate_text(seed, 90).replace("a", "a#")


CLEAN_ROWS = make_document_rows([generate_text(seed, 60 + seed) for seed in range(150)])
LOW_QUALITY_ROWS = make_document_rows(
    [
        generate_text_with_symbols(0),
        generate_text(1, 90).upper(),
        generate_text(2, 90).replace(" ", " 12 "),
        generate_text(3, 900).replace(" ", ""),
    ],
    200,
)


def test_counts_match_reference(documents):
    repeated_passage = " ".join(f"w{i}" for i in range(15))
    texts = [
        "a a a a",
        "a b c\na b c\n\n\n \n \nA b c\r\n",
        "<#> é|",
        f"{repeated_passage} {generate_text(0, 30)} {repeated_passage}",
        generate_text(0, 49),
    ]
    rows = make_document_rows(texts) + EDGE_CASE_ROWS
    result_df = assess_quality(documents(rows)).select(
        "doc_id", *COUNT_COLUMNS[:5], "base_failed"
    )
    assert_rows(result_df, [(row[0], *expected_counts(row[1])) for row in rows])


def test_thresholds_adapt_to_the_source(documents):
    code_rows = make_document_rows(
        [generate_text_with_symbols(seed) for seed in range(110)], 1000, source="code"
    )
    news_rows = make_document_rows(
        [generate_text(-seed, 80) for seed in range(250)], 2000, source="news"
    )
    rare_source_rows = make_document_rows(
        [
            generate_text_with_symbols("a"),
            generate_text_with_symbols("b"),
            generate_text("c", 80),
        ],
        3000,
        source=None,
    )
    rare_language_rows = make_document_rows(
        [generate_text_with_symbols("d"), generate_text("e", 80)], 4000, lang=None
    )
    verdicts_df = assess_quality(
        documents(
            CLEAN_ROWS
            + LOW_QUALITY_ROWS
            + code_rows
            + news_rows
            + rare_source_rows
            + rare_language_rows
        )
    )
    assert dict(
        to_sorted_rows(verdicts_df.where("NOT kept"), "doc_id", "failed_signals")
    ) == {
        200: ["symbols"],
        201: ["upper_case"],
        202: ["letterless"],
        203: ["word_length"],
        3000: ["symbols"],
        3001: ["symbols"],
        4000: ["symbols"],
    }


def test_merged_sketches_approximate_exact_quartiles(documents):
    sketches = [
        sketch_signals(measure(documents(batch)))
        for batch in (CLEAN_ROWS[:40], CLEAN_ROWS[40:])
    ]
    merged = (
        estimate_quantiles(sketches[0].union(sketches[1]), [], (0.25, 0.75))
        .where("signal = 'word_length'")
        .first()
    )
    signal_values = [
        np.sqrt(np.mean([1, *map(len, split_words(row[1]))])) for row in CLEAN_ROWS
    ]
    exact_quartiles = np.quantile(signal_values, [0.25, 0.75], method="inverted_cdf")
    assert merged.n == len(CLEAN_ROWS) and [
        merged.lower,
        merged.upper,
    ] == pytest.approx(exact_quartiles, rel=SKETCH_RELATIVE_ERROR)


def test_verdicts_match_reference_with_parent_group_smoothing(documents):
    groups = (
        [("en", "web")] * 140
        + [("en", None)] * 30
        + [(None, "web")] * 9
        + [("de", "web")]
    )
    rows = [
        (i, generate_text(i, 60 + i).replace("a", "a#", i * i % 31), *group)
        for i, group in enumerate(groups)
    ]
    rules = QualityRules(reach=0.1, standard_errors=0.5, parent_documents=20)
    bucket_ratio = 1.005 / 0.995
    result_rows = sorted(assess_quality(documents(rows), rules).collect())

    def sample_quantiles(values):
        return [
            sorted(values)[-((len(values) // 2 - k * len(values)) // 20) - 1]
            for k in range(1, 21)
        ]

    expected_kept = np.ones(len(rows), bool)
    for signal in SIGNALS:
        numerator, denominator = np.array(
            [
                (row[signal.count] + 1, (row[signal.per] + 1) ** signal.power)
                for row in result_rows
            ]
        ).T
        exact = np.sqrt(numerator / denominator)
        error_margin = 0.25 / np.sqrt(denominator)
        quantized = (
            bucket_ratio ** np.ceil(np.log(exact) / np.log(bucket_ratio)) * 0.995
        )
        for group in set(groups):
            in_group = np.array([group_key == group for group_key in groups])
            language_values = [
                *quantized[[group_key[0] == group[0] for group_key in groups]],
                *sample_quantiles(quantized),
            ]
            lower, upper = np.quantile(
                [*quantized[in_group], *sample_quantiles(language_values)],
                [0.05, 0.75],
                method="inverted_cdf",
            )
            too_low = signal.two_sided & (
                exact + error_margin < lower - 0.1 * (upper - lower)
            )
            expected_kept &= ~(
                in_group
                & (too_low | (exact - error_margin > upper + 0.1 * (upper - lower)))
            )
    assert [
        row.kept for row in result_rows
    ] == expected_kept.tolist() and 0.5 < expected_kept.mean() < 0.95


def test_retained_rows_are_unchanged_without_broadcast_joins(
    documents, without_broadcasts
):
    expected = CLEAN_ROWS + [
        row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50
    ]
    assert to_sorted_rows(
        drop_low_quality(documents(CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS))
    ) == to_sorted_rows(documents(expected))


def test_verdicts_agree_with_the_stored_labels(spark, sf_dir):
    verdicts_df = assess_quality(
        spark.read.parquet(f"{sf_dir}/documents.parquet")
    ).where("NOT base_failed")
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05


def test_empty_input_returns_no_rows(documents):
    assert assess_quality(documents([])).collect() == []
