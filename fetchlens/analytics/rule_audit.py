"""Measure the impact of the manually maintained segment rules to find unused or redundant ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lead, row_number, when

from fetchlens.functions.numbers import total, sum_columns
from fetchlens.functions.outcomes import SUCCESS, outcome_counts
from fetchlens.report.segments import CUSTOMER, match_rules
from fetchlens.report.threads import attempts, all_not_null


def segment_rule_impact(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the matched, decided and moved accounts for each rule.

    An account is *decided* by its first matching rule, and *moved* if removing that rule would
    change its segment.
    """
    attempts_by_account = attempts(events, "account_id", "status").groupBy("account_id")
    accounts = (
        attempts_by_account.agg(*outcome_counts(SUCCESS))
        .unionByName(events.select("account_id"), allowMissingColumns=True)
        .filter(all_not_null("account_id"))
        .groupBy("account_id")
        .agg(*sum_columns("attempts", "successes"))
    )
    priority_window = Window.partitionBy("account_id").orderBy("rule_no")
    is_first_match = row_number().over(priority_window) == 1
    changes_segment = is_first_match & (
        lead("seg", 1, CUSTOMER).over(priority_window) != col("seg")
    )
    return (
        match_rules(accounts, rules, "account_id")
        .withColumns({"decides": is_first_match, "moves": changes_segment})
        .unionByName(rules.select("rule_no", "seg"), allowMissingColumns=True)
        .groupBy("rule_no", "seg")
        .agg(
            count("account_id").alias("matched_accounts"),
            count_if("decides").alias("decided_accounts"),
            count_if("moves").alias("moved_accounts"),
            *(
                total(when(col("moves"), col(name))).alias(f"moved_{name}")
                for name in ("attempts", "successes")
            ),
        )
    )
