"""Assign accounts to segments using a table of ordered rules.

An ``equals`` rule matches the account id exactly. A ``contains`` rule matches a literal substring
of the lowercased id. The matching rule with the lowest ``rule_no`` takes precedence.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from fetchlens.operators.joins import null_safe_join

INTERNAL = "internal"
CUSTOMER = "customer_live"
MAX_INLINE_RULES = 200


def with_segment(
    df: DataFrame,
    rules: DataFrame,
    account_col: str = "account_id",
    default: str = CUSTOMER,
) -> DataFrame:
    """Add ``seg`` and the ``rule_no`` of the first matching rule. Null accounts get a null segment.

    Up to :data:`MAX_INLINE_RULES` rules are inlined as one expression to avoid a shuffle. Larger
    rule sets are matched using joins.
    """
    rule_rows = rules.take(MAX_INLINE_RULES + 1)
    if len(rule_rows) <= MAX_INLINE_RULES:
        matched = df.withColumn(
            "_rule", _first_matching_rule(col(account_col), rule_rows)
        )
    else:
        matches = match_rules(df.select(account_col).distinct(), rules, account_col)
        first_matches = matches.groupBy(account_col).agg(
            F.min(struct("rule_no", "seg")).alias("_rule")
        )
        matched = null_safe_join(df, first_matches, [account_col], "left")
    seg = when(col(account_col).isNotNull(), coalesce("_rule.seg", lit(default)))
    return matched.withColumns({"seg": seg, "rule_no": col("_rule.rule_no")}).drop(
        "_rule"
    )


def get_account_segments(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the segment of each distinct account in the event log."""
    return with_segment(events.select("account_id").distinct(), rules)


def _first_matching_rule(account_id: Column, rules: list[Row]) -> Column:
    predicates = {
        "equals": account_id.eqNullSafe,
        "contains": lower(account_id).contains,
    }
    match_expr = when(lit(False), lit(None).cast("struct<rule_no:bigint,seg:string>"))
    for rule in sorted(rules, key=lambda rule: rule.rule_no):
        if predicate := predicates.get(rule.match_kind):
            rule_struct = struct(
                lit(rule.rule_no).alias("rule_no"), lit(rule.seg).alias("seg")
            )
            match_expr = match_expr.when(predicate(rule.match_text), rule_struct)
    return match_expr


def match_rules(accounts: DataFrame, rules: DataFrame, account_col: str) -> DataFrame:
    """Return one row per distinct account and matching rule, with ``rule_no`` and ``seg``.

    Matching uses an equi-join. The join keys are the full id and every substring of the lowercased
    id with the same length as a ``contains`` rule's text.
    """
    contains_rules = rules.filter(col("match_kind") == "contains")
    pattern_lengths = contains_rules.agg(collect_set(F.length("match_text"))).scalar()
    lower_id = lower(account_col)
    length = col("length")
    substrings = (
        accounts.withColumn("lengths", pattern_lengths)
        .withColumn("length", explode("lengths"))
        .filter(length <= F.length(lower_id))
        .withColumn("start", explode(sequence(lit(1), F.length(lower_id) - length + 1)))
        .select(
            *accounts.columns, lit("contains"), lower_id.substr(col("start"), length)
        )
    )
    lookup_keys = accounts.select("*", lit("equals"), account_col).union(substrings)
    return (
        lookup_keys.toDF(*accounts.columns, "match_kind", "match_text")
        .join(rules, ["match_kind", "match_text"])
        .select(*accounts.columns, "rule_no", "seg")
        .distinct()
    )
