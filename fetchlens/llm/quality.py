"""Score text quality with weak supervision, estimating each rule's accuracy from the corpus.

No labels are needed. As in Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates
Using the EM Algorithm" (1979), each rule has one accuracy on good texts and one on bad texts, and
expectation-maximisation estimates both from the agreement between rules. Texts are filtered on
their probability of being good, so a single negative vote can be outweighed.

Text signals are computed once. The only shuffle counts the distinct vote patterns, which are
sufficient to fit the model. There are at most ``3 ** len(rules)`` of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, exp, expr, when

from fetchlens.llm.columns import unpack_rows, text_or_empty, pack_row
from fetchlens.llm.text_signals import compute_text_signals
from fetchlens.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# Hard filters: shorter or more repetitive texts are dropped regardless of the rule votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Priors: 75% of texts are good, and a rule rarely rejects a good text but detects only some of
# the bad ones. The pseudocount is the weight of the priors, as a number of texts.
_PRIOR_PSEUDOCOUNT = 4
_PRIOR_GOOD_SHARE = 0.75
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_MAX_ACCURACY = 0.999
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labelling function defined by two SQL predicates over :func:`compute_text_signals`.

    The rule abstains if neither predicate holds or the text has fewer than :data:`MIN_WORDS` words.
    """

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        return (
            when(col("n_words") < MIN_WORDS, ABSTAIN)
            .when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# Standard heuristics for web text. Each rule abstains between its good and bad thresholds.
DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters", "n_letters >= 0.92 * word_chars", "n_letters < 0.75 * word_chars"
    ),
    QualityRule(
        "real_words",
        "n_letterless_words <= 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    QualityRule(
        "word_length",
        "word_chars BETWEEN 4.5 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    QualityRule(
        "function_words",
        "n_short_words >= 0.15 * n_words",
        "n_short_words < 0.08 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals <= 0.1 * n_letters", "n_capitals > 0.4 * n_letters"
    ),
    QualityRule(
        "sentences",
        "n_sentence_lines >= 0.95 * n_lines",
        "n_sentence_lines < 0.12 * n_lines",
    ),
    QualityRule(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines <= 0.1 * n_lines",
        "n_dup_lines > 0.3 * n_lines",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct_words >= pow(n_words, 0.9)",
        "n_distinct_words < pow(n_words, 0.7)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy on good and on bad texts."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text and each rule's GOOD and BAD vote weights."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )

    def probability(self, votes: Column) -> Column:
        logit, good_weights, bad_weights = self.log_odds()
        for index, (good_weight, bad_weight) in enumerate(
            zip(good_weights, bad_weights, strict=True)
        ):
            vote = votes[index]
            logit += (
                when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-logit))


def fit_label_model(votes: np.ndarray, pattern_counts: np.ndarray) -> LabelModel:
    """Fit the label model to a matrix of vote patterns, weighted by the number of texts with each.

    Rules are constrained to be no worse than chance, so a GOOD vote never lowers a text's score
    and a corpus with no bad texts is not split into two classes.
    """
    voted_good = votes == GOOD
    voted_bad = votes == BAD

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        rate = (successes + _PRIOR_PSEUDOCOUNT * prior) / (trials + _PRIOR_PSEUDOCOUNT)
        return np.clip(rate, 1 - _MAX_ACCURACY, _MAX_ACCURACY)

    def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        good_accuracy = estimate_rate(
            good_counts @ voted_good,
            good_counts @ (voted_good | voted_bad),
            _PRIOR_ON_GOOD,
        )
        bad_accuracy = estimate_rate(
            bad_counts @ voted_bad, bad_counts @ (voted_good | voted_bad), _PRIOR_ON_BAD
        )
        good_share = estimate_rate(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), _PRIOR_GOOD_SHARE
        )
        return LabelModel(
            float(good_share),
            good_accuracy,
            np.maximum(bad_accuracy, 1 - good_accuracy),
        )

    posteriors = np.zeros(len(pattern_counts))
    model = m_step(posteriors, posteriors)
    for _ in range(_MAX_ITERATIONS):
        prior_logit, good_weights, bad_weights = model.log_odds()
        prev_posteriors = posteriors
        posteriors = 1 / (
            1
            + np.exp(
                -(prior_logit + voted_good @ good_weights + voted_bad @ bad_weights)
            )
        )
        if np.allclose(posteriors, prev_posteriors, rtol=0, atol=_TOLERANCE):
            break
        model = m_step(pattern_counts * posteriors, pattern_counts * (1 - posteriors))
    return model


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`compute_text_signals` columns and quality decision.

    ``base_failed`` flags texts below :data:`MIN_WORDS` or above :data:`MAX_REPEAT_PERCENT`,
    including null and empty texts. Any other text is ``kept`` if its ``quality_probability`` is at
    least ``min_probability``. ``objections`` lists the rules that voted BAD. Duplicate rows get
    the same result, and each one counts when fitting the model.
    """
    return _apply_quality_rules(
        docs.select("doc_id", compute_text_signals(text_or_empty())),
        rules,
        min_probability,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``.

    Each row is materialized with its votes while the model is fitted, so no document is shuffled.
    """
    scored = _apply_quality_rules(
        docs.select(pack_row(), compute_text_signals(text_or_empty())),
        rules,
        min_probability,
    )
    return unpack_rows(scored.filter("kept"))


def _apply_quality_rules(
    signals: DataFrame, rules: Sequence[QualityRule], min_probability: float
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules, not {len(rules)}")
    with_votes = materialize(
        signals.withColumn("votes", array(*(rule.vote() for rule in rules)))
    )
    patterns = with_votes.groupBy("votes").count().collect()
    patterns.sort()
    model = fit_label_model(
        np.array([votes for votes, _ in patterns]).reshape(-1, len(rules)),
        np.array([count for _, count in patterns]),
    )
    votes, n_words = col("votes"), col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    probability = model.probability(votes)
    failed_rules = (
        when(votes[index] == BAD, rule.name) for index, rule in enumerate(rules)
    )
    return with_votes.select(
        *signals.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
        concat_ws(",", *failed_rules).alias("objections"),
    )
