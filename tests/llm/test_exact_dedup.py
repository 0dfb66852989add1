import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col, spark_partition_id, when

from fetchlens.llm import queries, sql
from fetchlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from fetchlens.llm.heavy_keys import aggregate_heavy_keys, skew_aware_join
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_edge_case_documents,
    get_executed_plan,
    prose,
    table,
    add_conflicting_columns,
)

ROWS = [
    *((doc_id, prose(doc_id, 10)) for doc_id in range(200)),
    *((doc_id, "a frequent text") for doc_id in range(200, 300)),
    *[(300, "a  frequent text")] * 3,
    (None, "a frequent text "),
    (401, "r are"),
    (400, "ra\vre"),
    (399, "rare"),
    (398, "ra\u00a0re"),
    *make_edge_case_documents(),
]


def brute_force_duplicate_groups(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Group rows by text digest, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        normalized = re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")
        groups[hashlib.sha256(normalized.encode()).hexdigest()].append(row)
    return groups


def test_duplicate_groups_match_brute_force_for_frequent_and_rare_texts(spark):
    expected = [
        (doc_id, group[0][0], len(group), rank == 0, digest)
        for digest, group in brute_force_duplicate_groups(ROWS).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    result = find_exact_duplicates(add_conflicting_columns(table(spark, ROWS)))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    assert Counter(result.collect()) == Counter(expected)


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = add_conflicting_columns(table(spark, ROWS))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = Counter(
        group[0] for group in brute_force_duplicate_groups(ROWS).values()
    )
    assert Counter(row[:2] for row in deduped.collect()) == expected


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(sql.EXACT_DUPLICATE_GROUPS, medium_data)
    assert_same_rows(queries.exact_duplicate_groups(spark, medium_data), expected)


def skewed_keys(spark):
    """Build skewed keys. With 8 partitions the heavy-key threshold is 1,000 rows; -3 has 999."""
    row_id = col("id")
    key = when(row_id < 10_000, -1).when(row_id < 11_000, -2).when(row_id < 11_999, -3)
    return spark.range(32_000).withColumn("key", key.otherwise(row_id)).repartition(5)


def test_heavy_keys_are_exact_when_sketch_overflows(spark):
    result = aggregate_heavy_keys(skewed_keys(spark), "key", "id").collect()
    assert sorted(result) == [(-2, 1_000, 10_000), (-1, 10_000, 0)]


def test_skew_aware_join_distributes_heavy_key_without_aqe(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df = skewed_keys(spark)
    joined = skew_aware_join(df, df.groupBy("key").count(), "key")
    result = joined.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(result.id) == list(range(32_000))
    assert (result["count"] == result.groupby("key").id.transform("size")).all()
    assert result.task.value_counts().max() < 4_000
