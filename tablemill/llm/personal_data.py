"""Detect personally identifiable information (PII) using seed regexes and context pattern bootstrapping.

Email addresses, IP addresses, card numbers and phone numbers in standard formats are the seeds. Anything else that
looks like an identifier is a candidate. The words around each mention yield context patterns, such as ``call me _``,
and patterns and distinct values form a bipartite graph. In each iteration, a pattern's confidence is the mean belief
score of its values, and a value's belief is the highest confidence among its trusted patterns. Values discovered in
one iteration raise the confidence of other patterns in the next, until the beliefs converge. The implementation uses
only DataFrame operations.

Credentials rarely share a context with addresses or phone numbers, so they would be unreachable from the seeds. They
are bootstrapped separately: known access key formats and a few cue words act as patterns with a high prior.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.execution import Materialized, checkpoint, create_local_df, materialize
from tablemill.llm.frames import (
    ROW_KEY,
    PassthroughColumns,
    row_key,
    save_table,
    text_or_empty,
)
from tablemill.primitives.lookup import lookup_join

# Standard PII formats. Possessive quantifiers and lookbehinds don't change what matches; they keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = "identifier"
PII_KINDS = (*SEED_REGEXES, IDENTIFIER)

# Access keys identified by their providers' documented prefixes.
_ACCESS_KEY_REGEX = r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|[rs]k_live_[A-Za-z0-9]{24,}+)(?!\w)"
# Synthetic context pattern shared by all access keys, regardless of the surrounding text.
_ACCESS_KEY_CONTEXT = "<access key>"
# Candidate identifiers: an access key, an obfuscated email address ("[at]", "[dot]"), seven or more digits with
# optional separators, or a token of at least eight characters that contains a digit or an at sign.
_CANDIDATE_REGEX = (
    rf"(?<![\w.%+@-])(?:{_ACCESS_KEY_REGEX}|"
    r"[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
    r"|[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+[\w@]*+"
    r"|(?=[A-Za-z_.%+-]*+[0-9@])\w[\w.%+@-]{6,}\w)"
)
# Dates, year ranges and decimal numbers can match the candidate regex but are known not to be PII.
_NON_PII_REGEX = r"^(?:\d{4}[./-]\d\d?[./-]\d\d?(?:[ T]\d\d?)?|\d\d?[./-]\d\d?[./-]\d{4}|[12]\d{3} ?- ?[12]\d{3}|\d++\.\d++)$"
_IP_OCTET_REGEX = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
_MENTION_PREFILTER_REGEX = rf"[0-9@\[(]|{_ACCESS_KEY_REGEX}"
_CONTEXT_CHARACTERS = 48
# Beliefs are integer percentages, so their sums are order-independent and the iteration reaches a fixed point.
_MAX_CONFIDENCE = 100
_CONVERGENCE_METRICS = "coalesce(sum(belief), 0)", f"count_if(kind != '{IDENTIFIER}')"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for context pattern bootstrapping.

    A pattern is trusted once its confidence, smoothed with ``prior`` negative pseudo-counts, reaches
    ``min_confidence``. The defaults require five distinct seeds, so neither chance matches nor duplicated text can
    make a pattern trusted.

    Access keys and the lowercase ``cues`` need no seeds: their pseudo-counts and candidates start at
    ``start_confidence``. Dates and other known non-PII values still lower their confidence. Set ``start_confidence``
    to 0 to bootstrap from the seed regexes only. Set ``max_rounds`` to allow stopping before convergence.
    """

    max_rounds: int | None = None
    min_confidence: float = 0.7
    prior: float = 2.0
    cues: tuple[str, ...] = (
        "apikey",
        "bearer",
        "passwd",
        "password",
        "secret",
        "token",
    )
    start_confidence: float = 0.9


def find_personal_data(
    documents: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add a ``spans`` column with the PII found in each full text, replacing any column with that name.

    Each span has ``kind``, ``start`` and exclusive ``end`` offsets in code points, ``is_seed`` and ``confidence``.
    Spans are sorted by start and then in :data:`PII_KINDS` order. Seeds are the leftmost matches of each of the
    :data:`SEED_REGEXES` that pass validation, so seeds of different kinds may overlap. A discovered span never overlaps
    a seed regex match, valid or not. It takes the kind its pattern confidently predicts, falling back to
    ``identifier``. If several patterns predict a kind, the most confident one is used, and ties go to the last pattern
    in code point order.

    A null or empty text has no spans. Duplicate rows get the same spans and count as evidence only once. Ids, null or
    not, do not affect the result. Empty input produces empty output.
    """
    mentions = save_table(_extract_mentions(documents))
    candidates = mentions.where(F.col("role") == "candidate").drop("kind")
    discovered = lookup_join(
        candidates, _discover_identifiers(mentions, bootstrap), ["value"]
    ).where(F.col("belief").isNotNull())
    seeds = mentions.where(F.col("role") == "seed").withColumn("belief", F.lit(1.0))

    is_seed = (F.col("role") == "seed").alias("is_seed")
    span = F.struct(
        "kind", "start", "end", is_seed, F.col("belief").alias("confidence")
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", _kind_rank(F.col("kind")), span.alias("span")))
    )
    spans = (
        seeds.unionByName(discovered)
        .groupBy(ROW_KEY)
        .agg(sorted_spans["span"].alias("spans"))
    )
    passthrough = PassthroughColumns(documents)
    joined = passthrough.load(*row_key()).join(spans.hint("merge"), ROW_KEY, "left")
    return passthrough.unload(
        joined.withColumn("spans", F.coalesce("spans", F.array())), "spans"
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract every seed, candidate and known non-PII match, with its offsets, hashed ``value`` and context patterns."""
    text, value = F.col("text"), F.col("value")

    def extract_matches(kind: str, regex: str) -> Column:
        match_cols = F.regexp_extract_all(text, F.lit(regex), 0).alias(
            "values"
        ), F.split(text, regex).alias("gaps")
        return F.when(
            text.rlike(regex), F.struct(F.lit(kind).alias("kind"), *match_cols)
        )

    texts = documents.select(*row_key(), text_or_empty()).where(
        text.rlike(_MENTION_PREFILTER_REGEX)
    )
    regexes = SEED_REGEXES | {IDENTIFIER: _CANDIDATE_REGEX}
    matches_by_kind = texts.select(
        *ROW_KEY,
        F.inline(
            F.array(*[extract_matches(kind, regex) for kind, regex in regexes.items()])
        ),
    )
    before = F.slice("gaps", 1, F.size("values"))
    after = F.slice("gaps", 2, F.size("values"))
    match_contexts = F.arrays_zip(
        before.alias("before"), F.col("values").alias("value"), after.alias("after")
    )
    matches = matches_by_kind.select(
        *ROW_KEY, "kind", F.posexplode(match_contexts).alias("index", "match")
    ).select(
        *ROW_KEY,
        "kind",
        "index",
        "match.value",
        F.length("match.before").alias("gap"),
        _context_patterns(
            F.col("match.before"), F.col("match.value"), F.col("match.after")
        ).alias("patterns"),
    )

    end = F.sum(F.col("gap") + F.length(value)).over(
        Window.partitionBy(*ROW_KEY, "kind").orderBy("index")
    )
    with_offsets = matches.distinct().repartition(*ROW_KEY).withColumn("end", end)
    with_offsets = with_offsets.withColumn("start", F.col("end") - F.length(value))

    is_candidate = F.col("kind") == IDENTIFIER
    doc_window = Window.partitionBy(ROW_KEY)
    prev_seed_end = F.max(F.when(~is_candidate, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(~is_candidate, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    role = (
        F.when(is_candidate & ~value.rlike(_NON_PII_REGEX), "candidate")
        .when(_passes(), "seed")
        .otherwise("other")
    )
    mentions = with_offsets.withColumn("hidden", is_candidate & overlaps_seed).where(
        ~F.col("hidden")
    )
    return mentions.select(
        *ROW_KEY,
        "kind",
        "start",
        "end",
        "patterns",
        role.alias("role"),
        F.md5(value).alias("value"),
    )


def _passes() -> Column:
    """Return whether a seed regex match passes the validation for its kind."""
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(
                F.split("value", r"\."), lambda octet: octet.rlike(_IP_OCTET_REGEX)
            ),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(14, 19), _luhn_sum(digits) % 10 == 0),
        )
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(kind == "email")
    )


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )


def _context_patterns(before: Column, value: Column, after: Column) -> Column:
    """Build a mention's context patterns: the previous word, the previous two words, and the previous and next words.

    Non-letter characters are skipped.
    """
    prev_words = F.regexp_extract_all(
        F.lower(F.right(before, F.lit(_CONTEXT_CHARACTERS))), F.lit(r"\p{L}+"), 0
    )
    next_word = F.regexp_substr(
        F.lower(F.left(after, F.lit(_CONTEXT_CHARACTERS))), F.lit(r"\p{L}+")
    )
    one_word_pattern = F.concat(F.try_element_at(prev_words, F.lit(-1)), F.lit(" _"))
    two_word_patterns = F.concat(
        F.try_element_at(prev_words, F.lit(-2)), F.lit(" "), one_word_pattern
    ), F.concat(one_word_pattern, F.lit(" "), next_word)
    return F.array_compact(
        F.array(
            one_word_pattern,
            *two_word_patterns,
            F.when(value.rlike(f"^{_ACCESS_KEY_REGEX}$"), _ACCESS_KEY_CONTEXT),
        )
    )


def _discover_identifiers(
    mentions: DataFrame, bootstrap: BootstrapConfig
) -> Materialized:
    """Run the bootstrapping loop and return the ``belief`` and ``kind`` of each discovered ``value``."""
    seed_kind = F.min(F.when(F.col("role") == "seed", F.col("kind"))).alias("seed_kind")
    by_edge = mentions.withColumn("pattern", F.explode("patterns")).groupBy(
        "pattern", "value"
    )
    edges = checkpoint(
        by_edge.agg(
            seed_kind, F.bool_or(F.col("role") == "candidate").alias("is_candidate")
        )
    )
    beliefs = Materialized(
        create_local_df(
            mentions.sparkSession, [], "value string, belief bigint, kind string"
        ),
        0,
        0,
    )
    metrics = (0, 0)
    for _ in islice(count(), bootstrap.max_rounds):
        trusted_patterns = materialize(
            _select_trusted_patterns(lookup_join(edges, beliefs, ["value"]), bootstrap)
        )
        extracted = lookup_join(
            edges.where("is_candidate"), trusted_patterns, ["pattern"]
        ).where(F.col("confidence").isNotNull())
        kind = F.max_by(
            "kind", F.struct(F.col("kind") != IDENTIFIER, "confidence", "pattern")
        ).alias("kind")
        beliefs = materialize(
            extracted.groupBy("value").agg(F.max("confidence").alias("belief"), kind)
        )
        # Beliefs never decrease, so an unchanged sum means that no belief changed.
        prev_metrics = metrics
        metrics = beliefs.rows.selectExpr(*_CONVERGENCE_METRICS).first()
        if metrics <= prev_metrics:
            break
    return replace(
        beliefs,
        rows=beliefs.rows.withColumn("belief", F.col("belief") / _MAX_CONFIDENCE),
    )


def _select_trusted_patterns(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    is_cue = F.col("pattern").isin(
        _ACCESS_KEY_CONTEXT, *[f"{cue} _" for cue in bootstrap.cues]
    )
    prior_belief = F.when(
        is_cue, round(_MAX_CONFIDENCE * bootstrap.start_confidence)
    ).otherwise(0)
    candidate_belief = F.when(F.col("is_candidate"), F.greatest("belief", prior_belief))
    belief = F.when(F.col("seed_kind").isNotNull(), _MAX_CONFIDENCE).otherwise(
        candidate_belief
    )
    kind = F.coalesce("seed_kind", "kind")
    threshold = round(_MAX_CONFIDENCE * bootstrap.min_confidence)

    def smoothed_mean(total: Column) -> Column:
        return F.floor(total / (F.count("*") + bootstrap.prior))

    confident_kinds = [
        F.when(smoothed_mean(F.sum(F.when(kind == name, belief))) >= threshold, name)
        for name in SEED_REGEXES
    ]
    confidence = smoothed_mean(F.sum(belief) + bootstrap.prior * prior_belief)
    agg_cols = confidence.alias("confidence"), F.coalesce(
        *confident_kinds, F.lit(IDENTIFIER)
    ).alias("kind")
    return (
        edges.groupBy("pattern").agg(*agg_cols).where(F.col("confidence") >= threshold)
    )


def _kind_rank(kind: Column) -> Column:
    return F.array_position(F.lit(list(PII_KINDS)), kind).alias("rank")
