"""Logistic regression classifier shared by the success, expiry and dropout models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    lit,
    log,
    zeroifnull,
)

from fetchlens.operators.joins import null_safe_join
from fetchlens.sources.scratch import materialize

# Weight, in examples, of the base rate when smoothing a category's target encoding.
PRIOR_EXAMPLES = 3
L2_PENALTY = 0.005
# Broadcast up to this many of a feature's most frequent values. The rest are too rare to cause skew.
BROADCAST_VALUES = 50_000


class BinaryClassifier:
    """Logistic regression for the boolean ``label`` column, fitted on ``examples``.

    ``numeric_cols`` must not contain nulls. Each string column in ``categorical_cols`` is
    target-encoded as the log-odds of the label among examples with the same value. The encoding
    statistics are kept in a DataFrame, so cardinality is unlimited, and unseen values fall back to
    the base rate. Unless both classes are present, the prediction is a constant. ``examples`` is
    scanned more than once, so materialize it first.
    """

    def __init__(
        self,
        examples: DataFrame,
        label: str,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ):
        self._numbers = numeric_cols
        self._categories = categorical_cols
        count, positives = examples.agg(F.count("*"), count_if(label)).first()
        self._base_rate = (positives + 1) / (count + 2)
        self._regression = None
        if positives in (0, count):
            return

        if categorical_cols:
            unpivoted = examples.unpivot(
                label, list(categorical_cols), "category", "value"
            )
            count_exprs = [
                F.count("*").alias("_seen"),
                count_if(label).alias("_positive"),
            ]
            self._tallies = materialize(
                unpivoted.groupBy("category", "value").agg(*count_exprs)
            )
            self._values = self._tallies.count()
        target = col(label).cast("double")
        training = self._with_features(examples, own_answer=target).select(
            target.alias("label"), array_to_vector(col("features")).alias("features")
        )
        self._regression = LogisticRegression(regParam=L2_PENALTY, tol=1e-4).fit(
            training
        )

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the predicted probability as the column ``name``."""
        if self._regression is None:
            return rows.withColumn(name, lit(self._base_rate))
        weights = self._regression.coefficients.toArray().tolist()
        terms = (
            col("features")[index] * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (1 + exp(-sum(terms, self._regression.intercept)))
        return self._with_features(rows).select(*rows.columns, probability.alias(name))

    def _with_features(
        self, rows: DataFrame, own_answer: Column | None = None
    ) -> DataFrame:
        count = zeroifnull("_seen")
        positives = zeroifnull("_positive")
        if own_answer is not None:
            # Use leave-one-out encoding during training to prevent target leakage.
            count = count - 1
            positives = positives - own_answer
        rate = (positives + PRIOR_EXAMPLES * self._base_rate) / (count + PRIOR_EXAMPLES)
        for name in self._categories:
            rows = (
                self._with_tally(rows, name)
                .withColumn(f"_odds_{name}", log(rate / (1 - rate)))
                .drop("_seen", "_positive")
            )
        feature_cols = [*self._numbers, *(f"_odds_{name}" for name in self._categories)]
        return rows.withColumn(
            "features", array(*(col(c).cast("double") for c in feature_cols))
        )

    def _with_tally(self, rows: DataFrame, name: str) -> DataFrame:
        counts = self._tallies.filter(col("category") == name).drop("category")
        counts = counts.withColumnRenamed("value", name)
        if self._values <= BROADCAST_VALUES:
            return null_safe_join(rows, broadcast(counts), [name], "left")
        top_counts = broadcast(
            counts.orderBy(desc("_seen"), name).limit(BROADCAST_VALUES)
        )
        long_tail = null_safe_join(
            null_safe_join(rows, top_counts, [name], "left_anti"),
            counts,
            [name],
            "left",
        )
        return materialize(
            long_tail.unionByName(null_safe_join(rows, top_counts, [name]))
        )
