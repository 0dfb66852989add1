from collections import Counter

import corpus_pipeline
from fetchlens.sources.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_documents,
    get_executed_plan,
    prose,
    table,
    add_conflicting_columns,
)

COLUMNS = ("doc_id", "text", "source")


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(n, prose(n), "hot" if n < 144 else "books") for n in range(180)]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_rows = [
        (200 + n, prose(200 + n).replace(" ", "$$$ "), "hot") for n in range(10)
    ]
    exact_duplicate = (300, prose(1), "books")
    near_duplicate = (907, f"{prose(903, 30_000)} More.", None)
    rows = [
        *clean_rows,
        *corrupted_rows,
        exact_duplicate,
        near_duplicate,
        *((*row, None) for row in make_edge_case_documents()),
    ]
    docs, ids_by_stage = add_conflicting_columns(table(spark, rows, *COLUMNS)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    deduplicated_ids = Counter([*range(180), None, 903, 903, 906])
    assert ids_by_stage[:3] == [
        deduplicated_ids + Counter([300, 903, 907]),
        deduplicated_ids + Counter([907]),
        deduplicated_ids,
    ]
    assert Counter(row.source for row in docs.collect()) == {
        "hot": 112,
        "books": 36,
        None: 4,
    }
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == ids_by_stage[-1]


def test_quality_stage_has_no_shuffle_or_join(spark):
    docs = table(spark, [(n, prose(n), "hot") for n in range(5)], *COLUMNS)
    plan = get_executed_plan(corpus_pipeline.filter_quality(spark, docs, "unused"))
    assert "Exchange" not in plan and "Join" not in plan


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, [], *COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.isEmpty()
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(chunks_df.columns)
