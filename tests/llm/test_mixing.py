import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from fetchlens.llm.mixing import (
    MAX_CYCLE,
    Mixture,
    mix,
    schedule_mixture,
    tempered_mixture,
)
from fetchlens.llm.pfair import iter_pfair_cycle, build_pfair_slots
from tests.llm.corpus import make_edge_case_documents, table, add_conflicting_columns

SOURCE_SIZES = {"hot": 600, "books": 90, None: 61, "unwanted": 5}
MIXTURE = Mixture(
    {"hot": 0.5, "books": 0.3, None: 0.2, "unwanted": 0}, block_documents=3
)


def make_corpus_df(spark, source_sizes: dict):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)]
    return table(spark, rows, "doc_id", "text", "source")


def assert_proportional_order(order: list, weights: dict) -> None:
    total_weight = sum(weights.values())
    allocated = Counter()
    for num_slots, source in enumerate(order, start=1):
        allocated[source] += 1
        assert all(
            abs(allocated[key] * total_weight - num_slots * weights[key]) < total_weight
            for key in weights
        )


@pytest.mark.parametrize("seed", range(30))
def test_pfair_lag_stays_below_one_block(seed):
    rng = random.Random(seed)
    weights = [rng.choice([1, 1, 2, 3, 17, 200]) for _ in range(rng.randint(1, 12))]
    order = [source for source, _ in iter_pfair_cycle(weights)]
    assert_proportional_order(order * 2, dict(enumerate(weights)))


def test_schedule_is_proportional_and_ends_when_source_is_exhausted(spark):
    rows = schedule_mixture(
        add_conflicting_columns(make_corpus_df(spark, SOURCE_SIZES)), MIXTURE
    ).collect()
    assert {row[2:] for row in rows if row.source == "unwanted"} == {
        (*[None] * 6, False)
    }
    for source in ("hot", "books", None):
        source_rows = [row for row in rows if row.source == source]
        assert sorted(row.position for row in source_rows) == list(
            range(SOURCE_SIZES[source])
        )
        assert all(row.release <= row.slot < row.deadline for row in source_rows)
    blocks = sorted(
        {(row.slot, row.block, row.source) for row in rows if row.in_mixture}
    )
    assert [slot for slot, *_ in blocks] == list(range(101))
    assert_proportional_order(
        [source for *_, source in blocks], {"hot": 5, "books": 3, None: 2}
    )


def test_mix_follows_schedule_regardless_of_partitioning(spark, setting):
    docs = add_conflicting_columns(make_corpus_df(spark, SOURCE_SIZES))
    schedule_df = (
        schedule_mixture(docs, MIXTURE).filter("in_mixture").orderBy("slot", "position")
    )
    expected = [row.doc_id for row in schedule_df.collect()]
    setting("spark.sql.shuffle.partitions", 3)
    mixed_df = mix(docs.repartition(5), MIXTURE)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == expected


def test_skewed_source_is_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("hot").alias("source")
    )
    schedule_df = schedule_mixture(docs, Mixture({"hot": 1}))
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in schedule_df.select(
            spark_partition_id(), "slot"
        ).collect()
    )
    assert max(partition_sizes.values()) < 6_000


def test_null_ids_sort_last_and_are_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    doc_id = when(col("id") % 10 == 0, col("id"))
    docs = spark.range(20_000).select(
        doc_id.alias("doc_id"), lit("hot").alias("source")
    )
    schedule_df = schedule_mixture(docs, Mixture({"hot": 1}))
    rows = schedule_df.select(
        "doc_id", "position", spark_partition_id().alias("task")
    ).collect()
    assert max(Counter(row.task for row in rows).values()) < 6_000
    assert sorted(row.position for row in rows if row.doc_id is None) == list(
        range(2_000, 20_000)
    )


def test_tempered_mixture_downsamples_large_source_and_tolerates_tiny_source(spark):
    docs = make_corpus_df(spark, {"hot": 900, "books": 100, None: 1})
    mixed_df = mix(docs, tempered_mixture(docs, block_documents=1))
    assert Counter(row.source for row in mixed_df.collect()) == {
        "hot": 732,
        "books": 100,
        None: 1,
    }


def test_small_sources_are_fully_retained_beyond_max_cycle(spark):
    source = when(col("id") < 70_000, col("id") % 10_000).cast("string")
    docs = spark.range(105_000).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    mixture = tempered_mixture(docs, block_documents=1)
    rows = (
        schedule_mixture(docs, mixture).filter("in_mixture").orderBy("slot").collect()
    )
    quotas = {None: 737} | {str(source_id): 7 for source_id in range(10_000)}
    assert len(rows) == sum(quotas.values()) > MAX_CYCLE
    assert Counter(row.source for row in rows) == quotas
    assert all(
        row.release <= row.slot == slot < row.deadline for slot, row in enumerate(rows)
    )
    mixed_df = mix(docs.withColumn("text", lit("text")), mixture)
    assert [row.doc_id for row in mixed_df.collect()] == [row.doc_id for row in rows]


@pytest.mark.parametrize("seed", range(4))
def test_distributed_slot_ranges_match_single_pass_order(spark, seed):
    rng = random.Random(seed)
    weights = [rng.choice([1, 1, 2, 3, 17, 200]) for _ in range(rng.randint(2, 40))]
    order = list(iter_pfair_cycle(weights))
    expected = sorted(range(len(order)), key=order.__getitem__)
    assert sorted(build_pfair_slots(spark, weights, 5 + seed).collect()) == list(
        enumerate(expected)
    )


def test_join_and_literal_slot_lookups_produce_same_schedule(spark, monkeypatch):
    docs = make_corpus_df(spark, SOURCE_SIZES)
    expected = sorted(schedule_mixture(docs, MIXTURE).collect())
    monkeypatch.setattr("fetchlens.llm.mixing._LITERAL_SLOTS", 3)
    assert sorted(schedule_mixture(docs, MIXTURE).collect()) == expected


def test_mix_preserves_edge_case_rows(spark):
    rows = [(*row, None) for row in make_edge_case_documents()]
    docs = table(spark, rows, "doc_id", "text", "source")
    assert Counter(mix(docs, tempered_mixture(docs)).collect()) == Counter(rows)


def test_missing_source_yields_empty_mixture_unless_slots_are_set(spark):
    docs = make_corpus_df(spark, {"present": 40})
    weights = {"absent": 1, "present": 1}
    assert mix(docs, Mixture(weights)).isEmpty()
    assert mix(docs, Mixture(weights, slots=10, block_documents=2)).count() == 10


def test_handles_empty_input(spark):
    docs = make_corpus_df(spark, {})
    assert schedule_mixture(docs, tempered_mixture(docs)).isEmpty()


def test_weights_are_validated_and_scaled_to_integers():
    assert Mixture({"b": 0.25, "a": 0.5, "c": 0}).turns() == {"a": 2, "b": 1}
    assert Mixture({"a": 1, "b": 1e-12}).turns() == {"a": MAX_CYCLE, "b": 1}
    for weight in (-1, float("nan"), float("inf")):
        with pytest.raises(ValueError, match="weights"):
            Mixture({"a": weight})
