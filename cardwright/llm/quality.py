"""Score document quality with weak supervision, using only built-in Spark functions.

Each labeling rule votes for a document, votes against it or abstains. Expectation-maximisation estimates each rule's
vote probabilities on good and bad documents from rule agreement alone (Dawid and Skene, 1979). Using the posterior
probability of being good, rather than requiring every rule to pass, allows an unreliable rule to be outvoted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.errors import CardwrightError
from cardwright.llm.corpus import WORD_PATTERN, text_or_empty, extract_words
from cardwright.sources.scratch import materialize

AGAINST, ABSTAIN, FOR = VOTES = range(3)
REPEAT_WINDOW = 3
# The model is fitted on one count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
MAX_ITERATIONS = 200
TOLERANCE = 1e-7
# Priors and their strength as a document pseudo-count. They prevent label switching, and stop the model from
# inferring bad documents in a corpus that has none.
PRIOR_GOOD = 0.8
PRIOR_VOTES_IF_GOOD = (0.03, 0.17, 0.8)
PRIOR_VOTES_IF_BAD = (0.4, 0.2, 0.4)
PRIOR_PSEUDO_COUNT = 20


class LabelingRule(NamedTuple):
    """Two SQL predicates over the columns of :func:`compute_text_statistics`. If neither holds, the rule abstains."""

    name: str
    bad_if: str
    good_if: str


LABELING_RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    LabelingRule(
        "capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.1 * n_letters"
    ),
    LabelingRule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
    ),
    LabelingRule(
        "short_words",
        "n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    LabelingRule(
        "sentences",
        "n_sentences < 0.005 * n_words OR n_sentences > 0.5 * n_words",
        "n_sentences > 0.02 * n_words AND n_sentences < 0.25 * n_words",
    ),
    LabelingRule(
        "repeated_words",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's vote probabilities given a good or a bad document."""

    good_share: float
    if_good: tuple[tuple[float, ...], ...]
    if_bad: tuple[tuple[float, ...], ...]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        return [
            (p_good * good[FOR] + (1 - p_good) * bad[AGAINST])
            / (1 - p_good * good[ABSTAIN] - (1 - p_good) * bad[ABSTAIN])
            for good, bad in zip(self.if_good, self.if_bad)
        ]

    def log_odds(self) -> tuple[float, list[list[float]]]:
        """Return the prior log-odds of being good and the log-likelihood ratio for each rule and vote."""
        vote_probs = zip(self.if_good, self.if_bad)
        log_ratios = [
            [math.log(good[vote] / bad[vote]) for vote in VOTES]
            for good, bad in vote_probs
        ]
        return math.log(self.good_share / (1 - self.good_share)), log_ratios


def score_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = LABELING_RULES
) -> DataFrame:
    """Return the :func:`compute_text_statistics` columns, rule ``votes`` and posterior ``quality`` for each input row.

    The model is fitted on all rows, including duplicates. A null or empty text has all-zero counts, so the
    default rules abstain on it. Null ids and extra columns have no effect; empty input yields an empty result.
    """
    if len(rules) > MAX_RULES:
        raise CardwrightError(f"at most {MAX_RULES} rules can vote")
    votes = (
        F.when(F.expr(rule.bad_if), AGAINST)
        .when(F.expr(rule.good_if), FOR)
        .otherwise(ABSTAIN)
        for rule in rules
    )
    labeled = materialize(compute_text_statistics(docs)).withColumn(
        "votes", F.array(*votes)
    )
    pattern_counts = {
        tuple(pattern): count
        for pattern, count in sorted(labeled.groupBy("votes").count().collect())
    }
    prior_log_odds, log_ratios = fit_label_model(pattern_counts, len(rules)).log_odds()
    log_odds = sum(
        (F.lit(ratios)[F.col("votes")[i]] for i, ratios in enumerate(log_ratios)),
        F.lit(prior_log_odds),
    )
    return labeled.withColumn("quality", 1 / (1 + F.exp(-log_odds)))


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id and the following counts over the full text, computed per row without a shuffle.

    - n_words and word_chars (total code points in words); n_letters and n_capitals
    - n_symbols: occurrences of the characters ``#*$%&|<>``
    - n_short_words: words of up to three lowercase letters, which in most languages are function words
    - n_sentences: full stops, question marks and exclamation marks that end a word
    - n_lines: lines containing a word; n_dup_lines: those that duplicate an earlier line
    - n_repeat_words: words covered by a repeated trigram, including its first occurrence
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    length = F.length(text)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_letters": length - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_short_words": F.regexp_count(text, F.lit(r"(?<!\S)\p{Ll}{1,3}+(?!\S)")),
        "n_sentences": F.regexp_count(text, F.lit(r"[.?!](?!\S)")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
    }
    return (
        docs.select("doc_id", text_or_empty())
        .withColumns({"words": extract_words(text), "lines": lines})
        .withColumn("windows", _sorted_ngrams(F.col("words")))
        .withColumn("repeats", _repeated_ngram_starts(F.col("windows")))
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count of each vote pattern."""
    model = LabelModel(
        PRIOR_GOOD,
        (PRIOR_VOTES_IF_GOOD,) * rule_count,
        (PRIOR_VOTES_IF_BAD,) * rule_count,
    )
    for _ in range(MAX_ITERATIONS):
        prior_log_odds, log_ratios = model.log_odds()
        good_counts, bad_counts = {}, {}
        for votes, count in pattern_counts.items():
            log_odds = prior_log_odds + sum(
                ratios[vote] for ratios, vote in zip(log_ratios, votes)
            )
            # Only documents with at least one AGAINST vote contribute to the bad class.
            bad_counts[votes] = (
                count / (1 + math.exp(log_odds)) if AGAINST in votes else 0.0
            )
            good_counts[votes] = count - bad_counts[votes]
        p_good = (sum(good_counts.values()) + PRIOR_PSEUDO_COUNT * PRIOR_GOOD) / (
            sum(pattern_counts.values()) + PRIOR_PSEUDO_COUNT
        )
        delta = abs(p_good - model.good_share)
        if_good = _estimate_vote_probabilities(
            good_counts, PRIOR_VOTES_IF_GOOD, rule_count
        )
        model = LabelModel(
            p_good,
            if_good,
            _estimate_vote_probabilities(bad_counts, PRIOR_VOTES_IF_BAD, rule_count),
        )
        if delta < TOLERANCE:
            break
    return model


def _estimate_vote_probabilities(
    pattern_counts: Mapping[tuple[int, ...], float],
    prior: Sequence[float],
    rule_count: int,
) -> tuple[tuple[float, ...], ...]:
    counts_by_rule = [
        [PRIOR_PSEUDO_COUNT * prob for prob in prior] for _ in range(rule_count)
    ]
    for votes, count in pattern_counts.items():
        for vote_counts, vote in zip(counts_by_rule, votes):
            vote_counts[vote] += count
    return tuple(
        tuple(count / sum(vote_counts) for count in vote_counts)
        for vote_counts in counts_by_rule
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return all n-grams of ``REPEAT_WINDOW`` words with their start offsets, sorted so duplicates are adjacent."""
    n_ngrams = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    shifted = (
        F.slice(words, offset + 1, n_ngrams).alias(f"word_{offset}")
        for offset in range(REPEAT_WINDOW)
    )
    return F.sort_array(
        F.arrays_zip(
            *shifted,
            F.slice(F.sequence(F.lit(0), n_ngrams), 1, n_ngrams).alias("start"),
        )
    )


def _repeated_ngram_starts(ngrams: Column) -> Column:
    """Return the ascending start offsets of duplicates in the sorted ``ngrams``. An offset may appear twice."""

    def equals_next(index: Column) -> Column:
        first = F.get(ngrams, index)
        second = F.get(ngrams, index + 1)
        return reduce(
            and_,
            (
                first[f"word_{offset}"] == second[f"word_{offset}"]
                for offset in range(REPEAT_WINDOW)
            ),
        )

    match_indices = F.filter(F.sequence(F.lit(0), F.size(ngrams)), equals_next)
    starts = F.transform(
        match_indices, lambda i: F.array(ngrams[i]["start"], ngrams[i + 1]["start"])
    )
    return F.sort_array(F.flatten(starts))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the given ascending offsets, counting overlaps once."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
