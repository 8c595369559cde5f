"""Score document quality by weak supervision: rules vote or abstain, and their accuracies are learnt without labels.

All per-document work runs in SQL. The label model (Dawid and Skene, 1979) only needs the count of each vote
combination, of which there are at most ``3 ** n_rules``.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popatlas.functions.sql import double, let, literal
from popatlas.llm.columns import quoted, text_or_empty, unwrap_columns, expand_struct
from popatlas.llm.scratch import materialise
from popatlas.operators.grouping import aggregate
from popatlas.runtime import repartition_if_small

REPEAT_NGRAM_SIZE = 8
MAX_RULES = 12

# Prior accuracy of a rule on good (1) and bad (-1) texts, and the prior's weight as a pseudo-count of votes.
# A rule rarely rejects a good text, and detects only one kind of bad text.
PRIOR_ACCURACY = {1: 0.99, -1: 0.3}
PRIOR_VOTES = 10
# Cap each rule's estimated recall on bad texts, or the most common defect would mask all the others.
MAX_RECALL = 0.5

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS = (
    *BASE_METRICS,
    "n_lines",
    "n_distinct_words",
    "n_distinct_pairs",
    "n_stutters",
)
METRICS += ("n_letters", "n_capitals", "n_letterless_words", "n_mark_runs")
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# In Java regexes, whitespace is the space character plus the range from tab to carriage return.
_WORD_PATTERN = literal(r"\S+")


class QualityRule(NamedTuple):
    """A labelling function of SQL conditions on the metrics: votes -1 if ``bad``, else 1 if ``good``, else abstains."""

    name: str
    bad: str
    good: str


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols > 0.2 * n_words", "n_symbols <= 0.02 * n_words"),
    QualityRule(
        "letters",
        "n_letters < 0.7 * word_chars OR n_letterless_words > 0.2 * n_words",
        "n_letters >= 0.9 * word_chars",
    ),
    QualityRule(
        "shouting",
        "n_capitals > 0.5 * n_letters",
        "n_capitals BETWEEN 1 AND 0.15 * n_letters",
    ),
    QualityRule("emphasis", "n_mark_runs > 0.2 * n_words", "n_mark_runs = 0"),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
        "word_chars <= 10 * n_words",
    ),
    QualityRule(
        "variety",
        "n_distinct_words < 2.5 * sqrt(n_words)",
        "n_distinct_words >= 4 * sqrt(n_words)",
    ),
    QualityRule(
        "repeated_pairs",
        "n_distinct_pairs < 0.5 * n_words",
        "n_distinct_pairs >= 0.8 * n_words",
    ),
    QualityRule(
        "stutter", "n_stutters > 0.3 * n_words", "n_stutters <= 0.05 * n_words"
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.5 * n_lines",
        "n_dup_lines = 0 AND n_lines > 1",
    ),
    QualityRule(
        "repeated_passages", "n_repeat_words > 0.25 * n_words", "n_repeat_words = 0"
    ),
)


class LabelModel(NamedTuple):
    """The prior probability that a text is good, and each rule's accuracy on good and on bad texts."""

    good_share: float
    right_on_good: list[float]
    right_on_bad: list[float]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, the log-likelihood ratio of good to bad quality for a vote of 1, -1 or 0."""
        return [
            {
                1: math.log(good_accuracy / (1 - bad_accuracy)),
                -1: math.log((1 - good_accuracy) / bad_accuracy),
                0: 0.0,
            }
            for good_accuracy, bad_accuracy in zip(
                self.right_on_good, self.right_on_bad
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def assess_quality(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the ``METRICS`` columns, the rules' ``votes``, the posterior ``quality``, ``base_failed`` and ``kept``.

    A text fails the base check if it has fewer than 20 words, or if over 30% of its words are in repeated 8-grams.
    Any other text is kept if its quality is at least ``threshold``. The model is fitted on the distinct texts that
    pass the base check, so duplicates do not bias it. Null text is treated as empty and fails.

    ``keep`` lists the input columns to pass through (default: all). Output columns replace those of the same name.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    passthrough_columns = "*" if keep is None else ", ".join(map(quoted, keep))
    texts = repartition_if_small(
        docs.selectExpr(
            f"struct({passthrough_columns}) AS given",
            f"{text_or_empty(quoted(text_column))} AS text",
        )
    )
    votes_expr = ", ".join(
        f"CASE WHEN {rule.bad} THEN -1 WHEN {rule.good} THEN 1 ELSE 0 END"
        for rule in rules
    )
    with_votes = materialise(_compute_metrics(texts)).selectExpr(
        "*", f"array({votes_expr}) AS votes", f"{BASE_FAILURE_CONDITION} AS base_failed"
    )
    vote_counts = aggregate(
        with_votes.filter("NOT base_failed"), ["votes"], "count(DISTINCT text_hash)"
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in sorted(vote_counts.collect())},
        len(rules),
        MAX_RECALL,
    )

    log_odds_terms = [
        f"CASE votes[{rule_idx}] WHEN 1 THEN {double(log_ratios[1])} WHEN -1 THEN {double(log_ratios[-1])} ELSE 0 END"
        for rule_idx, log_ratios in enumerate(model.evidence())
    ]
    log_odds_expr = " + ".join([double(model.prior_log_odds()), *log_odds_terms])
    scored = with_votes.selectExpr("*", f"1 / (1 + exp(-({log_odds_expr}))) AS quality")
    kept_expr = f"NOT base_failed AND quality >= {double(threshold)} AS kept"
    return unwrap_columns(
        scored, *METRICS, "votes", "quality", "base_failed", kept_expr
    )


def drop_low_quality(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` marks as ``kept``, leaving their columns unchanged."""
    nested = docs.selectExpr("struct(*) AS document", f"{quoted(text_column)} AS text")
    return (
        assess_quality(nested, rules=rules, keep=["document"])
        .filter("kept")
        .select("document.*")
    )


def fit_label_model(
    vote_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_recall: float = 1.0,
    max_iterations: int = 200,
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation from the counts of vote combinations.

    Assumes that good texts are the majority and that no rule is worse than chance. This prevents label
    switching, and means that a text with no negative votes is more likely good than bad.
    """
    model = LabelModel(
        0.8, [PRIOR_ACCURACY[1]] * n_rules, [PRIOR_ACCURACY[-1]] * n_rules
    )
    posteriors = {}
    for _ in range(max_iterations):
        evidence, prev_posteriors = model.evidence(), dict(posteriors)
        for votes in vote_counts:
            log_odds = model.prior_log_odds() + sum(
                log_ratios[vote] for log_ratios, vote in zip(evidence, votes)
            )
            posteriors[votes] = 1 / (1 + math.exp(-log_odds))
        if all(
            abs(posteriors[votes] - prev_posteriors.get(votes, -1)) < 1e-9
            for votes in vote_counts
        ):
            break
        good_counts = {
            votes: count * posteriors[votes] for votes, count in vote_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in vote_counts.items()
        }
        good_accuracies = [
            max(0.5, _estimate_accuracy(good_counts, rule_idx, 1))
            for rule_idx in range(n_rules)
        ]
        bad_accuracies = [
            max(
                1 - good_accuracies[rule_idx],
                min(max_recall, _estimate_accuracy(bad_counts, rule_idx, -1)),
            )
            for rule_idx in range(n_rules)
        ]
        model = LabelModel(
            max(0.6, (sum(good_counts.values()) + 1) / (sum(vote_counts.values()) + 2)),
            good_accuracies,
            bad_accuracies,
        )
    return model


def _estimate_accuracy(
    weights: Mapping[tuple[int, ...], float], rule_idx: int, true_label: int
) -> float:
    correct_weight = sum(
        weight for votes, weight in weights.items() if votes[rule_idx] == true_label
    )
    total_weight = sum(weight for votes, weight in weights.items() if votes[rule_idx])
    return (correct_weight + PRIOR_ACCURACY[true_label] * PRIOR_VOTES) / (
        total_weight + PRIOR_VOTES
    )


def _compute_metrics(texts: DataFrame) -> DataFrame:
    def count_matches(pattern: str) -> str:
        return f"regexp_count(text, {literal(pattern)})"

    words_expr = f"regexp_extract_all(text, {_WORD_PATTERN}, 0)"
    lines_expr = rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN})"
    word_fields = "transform(words, word -> xxhash64(word)) AS hashes, length(concat_ws('', words)) AS word_chars"
    tokenized = expand_struct(
        texts,
        F.expr(
            let("words", words_expr, f"struct({word_fields}, {lines_expr} AS lines)")
        ),
    )
    metric_exprs = {
        "n_words": "size(hashes)",
        "word_chars": "word_chars",
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(hashes) > {REPEAT_NGRAM_SIZE}, {_count_repeated_ngram_words()}, 0)",
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(hashes))",
        "n_distinct_pairs": "size(array_distinct(transform(hashes, (word, i) -> xxhash64(word, get(hashes, i - 1)))))",
        "n_stutters": "size(filter(hashes, (word, i) -> word = get(hashes, i - 1)))",
        "n_letters": "word_chars - " + count_matches(r"[^\p{L}\s\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r"[^\p{L}\s](?<!\S.)[^\p{L}\s]*+(?!\S)"),
        "n_mark_runs": count_matches("[!?#*$%&|<>~=_]{2,}"),
    }
    metric_columns = (
        f"CAST({expr} AS BIGINT) AS {name}" for name, expr in metric_exprs.items()
    )
    return tokenized.selectExpr("given", "xxhash64(text) AS text_hash", *metric_columns)


def _count_repeated_ngram_words() -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    N-grams are compared by 64-bit hash. Most texts have no repeats and skip the sort.
    """
    ngram_hash = f"xxhash64(slice(hashes, i, {REPEAT_NGRAM_SIZE}))"
    ngram_hashes = f"transform(sequence(1, size(hashes) - {REPEAT_NGRAM_SIZE - 1}), i -> {ngram_hash})"
    sorted_ngrams = "sort_array(transform(windows, (content, i) -> struct(content AS content, i AS start)))"
    duplicates = "filter(ordered, (one, i) -> one.content IN (get(ordered, i - 1).content, get(ordered, i + 1).content))"
    starts = let("ordered", sorted_ngrams, f"sort_array({duplicates}.start)")
    covered_lengths = f"transform(starts, (start, i) -> least({REPEAT_NGRAM_SIZE}, get(starts, i + 1) - start))"
    n_covered = f"aggregate({let('starts', starts, covered_lengths)}, 0, (so_far, step) -> so_far + step)"
    return let(
        "windows",
        ngram_hashes,
        f"if(size(array_distinct(windows)) = size(windows), 0, {n_covered})",
    )
