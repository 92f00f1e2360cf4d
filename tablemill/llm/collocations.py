"""Mine the top-scoring collocations per language using best-first branch and bound.

Split a phrase with count ``a`` into two parts with counts ``l`` and ``r``. In a corpus of ``n`` words, the split
scores ``floor(1000 * a * n / (l * r))``, and the phrase's score is the minimum over its splits. Since ``a <= r``, no
extension of a prefix with count ``l`` can score more than ``floor(1000 * n / l)``, so every prefix count gives an
admissible upper bound.

The frontier starts with the frequent words and is expanded in frequency bands, highest bounds first. Each pass over
the corpus scores the frontier phrases and finds their frequent extensions, which form the next frontier. A phrase is
pruned if its bound is below the lowest top-k score for its language. A phrase that could still tie is kept, because
ties are broken by count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.errors import ConfigError
from tablemill.execution import (
    Materialized,
    checkpoint,
    create_local_df,
    materialize,
    get_shuffle_partitions,
)
from tablemill.llm.frames import text_or_empty
from tablemill.llm.phrase_counts import PhraseCounter, count_words
from tablemill.primitives.lookup import lookup_join

UNKNOWN_LANGUAGE = "und"

_TOP_PHRASES_SCHEMA = "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, score bigint"
_PHRASE_KEY = ["lang", "phrase"]
_BUCKETS_PER_DOUBLING = 4
_BAND_GROWTH_FACTOR = 8
_NUM_BANDS = 3


@dataclass(frozen=True)
class CollocationConfig:
    """Selection criteria for collocations.

    A candidate has two to ``max_words`` words and occurs at least ``min_count`` times. It is excluded if a longer
    candidate contains it and has at least ``absorb_percent`` percent of its count. The best ``top`` candidates are
    returned per language. ``first_band`` only affects performance: words totaling that many occurrences are cheap
    enough to expand in a single band.
    """

    top: int = 2000
    min_count: int = 100
    max_words: int = 5
    absorb_percent: int = 100
    first_band: int = 1 << 23

    def __post_init__(self) -> None:
        if min(self.top, self.min_count, self.max_words - 1, self.first_band) < 1:
            raise ConfigError(
                "a collocation has at least two words, and all limits must be positive"
            )


def mine_collocations(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top phrases per ``lang``: 1-based ``rank``, ``phrase``, the counts ``a, l, r, n`` and ``score``.

    Texts are read in full, with A to Z lowercased. They are split into segments at ``.,;:!?`` and line breaks, then
    into words at spaces and tabs. Overlapping occurrences are all counted, and all arithmetic is exact. If several
    splits tie for the lowest score, the first is reported. Phrases are ranked by descending score, then descending
    count, then byte order.

    Null or empty text has no words, and a null language becomes ``und``. Duplicate rows are all counted. IDs and other
    columns are ignored. A language without candidates produces no rows, and neither does empty input.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts_df = documents.select(lang, text_or_empty())
    frequent_words = _find_frequent_words(count_words(texts_df), config)
    counter = PhraseCounter(texts_df, frequent_words)
    top_phrases = Materialized(
        create_local_df(documents.sparkSession, [], _TOP_PHRASES_SCHEMA), 0, 0
    )
    for band_df in _split_frequency_bands(frequent_words.rows, config):
        frontier = _prune_frontier(band_df, top_phrases, config)
        while frontier.count:
            counts = materialize(
                counter.around(frontier, config.max_words).where(
                    F.col("count") >= config.min_count
                )
            )
            top_phrases = _best(
                top_phrases.rows.drop("rank").unionByName(
                    _filter_maximal_phrases(frontier.rows, counts, config)
                ),
                config,
            )
            frontier = _prune_frontier(
                _expand_frontier(frontier, counts.rows), top_phrases, config
            )
    return top_phrases.rows


def _find_frequent_words(
    word_counts_df: DataFrame, config: CollocationConfig
) -> Materialized:
    """Build the initial frontier. Each node has ``lang``, ``phrase``, the language's ``n`` and prefix ``counts``."""
    phrase_if_frequent = F.when(
        F.col("count") >= config.min_count, F.col("phrase")
    ).alias("phrase")
    grouped_df = checkpoint(
        word_counts_df.groupBy("lang", phrase_if_frequent).agg(
            F.sum("count").alias("count")
        )
    )
    totals = materialize(grouped_df.groupBy("lang").agg(F.sum("count").alias("n")))
    frequent_df = lookup_join(grouped_df.dropna(subset="phrase"), totals, ["lang"])
    return materialize(
        frequent_df.select(*_PHRASE_KEY, "n", F.array("count").alias("counts"))
    )


def _split_frequency_bands(
    words_df: DataFrame, config: CollocationConfig
) -> Iterator[DataFrame]:
    """Yield the words in a few bands of growing total count, from rare to common (i.e. by descending bound)."""
    count = F.col("counts")[0]
    bucket = F.floor(_BUCKETS_PER_DOUBLING * F.log2(count))
    histogram = sorted(words_df.groupBy(bucket).agg(F.sum(count)).collect())
    threshold = max(
        config.first_band,
        sum(bucket_total for _, bucket_total in histogram)
        / _BAND_GROWTH_FACTOR ** (_NUM_BANDS - 1),
    )
    first_bucket, running_total = 0, 0
    for last_bucket, bucket_total in histogram:
        running_total += bucket_total
        if running_total >= threshold or last_bucket == histogram[-1][0]:
            yield words_df.where(bucket.between(first_bucket, last_bucket))
            first_bucket = last_bucket + 1
            threshold = threshold * _BAND_GROWTH_FACTOR


def _prune_frontier(
    nodes_df: DataFrame, top_phrases: Materialized, config: CollocationConfig
) -> Materialized:
    """Keep the nodes whose upper bound still reaches the top-k cutoff for their language."""
    if top_phrases.count < config.top:
        return materialize(nodes_df)
    cutoffs_df = top_phrases.rows.where(F.col("rank") == config.top).select(
        "lang", F.col("score").alias("cutoff")
    )
    cutoffs = Materialized(
        cutoffs_df, top_phrases.count // config.top, top_phrases.size // config.top
    )
    upper_bound = _association_score(F.lit(1), F.array_max("counts"), F.lit(1))
    return materialize(
        lookup_join(nodes_df, cutoffs, ["lang"])
        .where(upper_bound >= F.coalesce("cutoff", F.lit(0)))
        .drop("cutoff")
    )


def _expand_frontier(frontier: Materialized, counts_df: DataFrame) -> DataFrame:
    """Return the nodes that extend a frontier phrase by one word."""
    extensions_df = counts_df.select(
        "lang",
        F.col("phrase").alias("longer"),
        "count",
        _drop_last_word().alias("phrase"),
    )
    matched_df = lookup_join(extensions_df, frontier, _PHRASE_KEY).dropna(subset="n")
    return matched_df.select(
        "lang",
        F.col("longer").alias("phrase"),
        "n",
        F.expr("array_append(counts, count) AS counts"),
    )


def _filter_maximal_phrases(
    frontier_df: DataFrame, counts: Materialized, config: CollocationConfig
) -> DataFrame:
    """Return the frontier candidates not subsumed by a longer phrase, each with its lowest-scoring split.

    Any longer phrase that contains a candidate also contains a one-word extension of it, which is at least as
    frequent. Only one-word extensions therefore need to be checked.
    """
    phrase_count = F.element_at("counts", -1).alias("a")
    splits_df = frontier_df.select(
        "lang",
        F.col("phrase").alias("whole"),
        "n",
        phrase_count,
        F.posexplode("counts").alias("cut", "l"),
    )
    suffix = F.expr("substring_index(whole, ' ', cut - regexp_count(whole, ' '))")
    split_counts_df = lookup_join(
        splits_df.withColumn("phrase", suffix).where("phrase != ''"),
        counts,
        _PHRASE_KEY,
    )
    score = _association_score(F.col("a"), F.col("l"), F.col("count")).alias("score")
    scored_split = F.struct(
        score, "cut", "a", "l", F.col("count").alias("r"), "n"
    ).alias("weakest")
    scored_df = split_counts_df.select(
        "lang", F.col("whole").alias("phrase"), scored_split
    )

    without_first_word = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    subphrase = F.explode(F.array(without_first_word, _drop_last_word())).alias(
        "phrase"
    )
    extension_counts_df = counts.rows.select("lang", subphrase, "count").where(
        F.col("phrase").contains(" ")
    )
    by_phrase = scored_df.unionByName(
        extension_counts_df, allowMissingColumns=True
    ).groupBy(_PHRASE_KEY)
    aggregated_df = by_phrase.agg(
        F.min("weakest").alias("weakest"), F.max("count").alias("longer")
    )
    is_subsumed = F.coalesce(
        100 * F.col("longer") >= config.absorb_percent * F.col("weakest.a"),
        F.lit(False),
    )
    return (
        aggregated_df.where(F.col("weakest").isNotNull() & ~is_subsumed)
        .select(*_PHRASE_KEY, "weakest.*")
        .drop("cut")
    )


def _best(candidates_df: DataFrame, config: CollocationConfig) -> Materialized:
    """Return the top-k phrases per language. A salted first pass keeps any one task from sorting a whole language."""
    salt = F.pmod(
        F.xxhash64("phrase"), F.lit(get_shuffle_partitions(candidates_df.sparkSession))
    )
    for partition_cols in (["lang", salt], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(partition_cols).orderBy(
                F.desc("score"), F.desc("a"), "phrase"
            )
        )
        candidates_df = candidates_df.withColumn("rank", rank.cast("bigint")).where(
            F.col("rank") <= config.top
        )
    return materialize(
        candidates_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def _drop_last_word() -> Column:
    return F.expr("substring_index(phrase, ' ', regexp_count(phrase, ' '))")


def _association_score(
    joint_count: Column, left_count: Column, right_count: Column
) -> Column:
    """Score a split using 38-digit decimals, which keep the products exact for corpora of up to 10^17 words."""
    decimal_type = "decimal(38, 0)"
    return F.call_function(
        "div",
        joint_count.cast(decimal_type) * F.col("n") * 1000,
        left_count.cast(decimal_type) * right_count,
    )
