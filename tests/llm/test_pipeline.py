"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

import corpus_pipeline
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import assert_rows


def test_each_stage_removes_only_targeted_documents(spark, corpus, frame, tmp_path):
    rng = random.Random(1)
    clean_texts = [" ".join(random_words(rng, 150)) for _ in range(40)]
    passage = " ".join(random_words(rng, 12))
    injected_docs = [
        *((doc_id, "### $$$ !!! " * doc_id) for doc_id in range(90, 100)),
        (101, clean_texts[0]),
        (102, clean_texts[1] + " and more"),
        (103, " ".join([*random_words(rng, 100), passage])),
        (104, None),
        (None, " ".join(random_words(rng, 100_000))),
        (2, clean_texts[2]),
    ]
    labels = [(104, 1), *((i, 1) for i in range(9)), *((i, 0) for i in range(90, 95))]
    tables = {
        "documents": with_conflicting_columns(
            corpus([*enumerate(clean_texts), *injected_docs])
        ),
        "labels": frame("doc_id long, quality int", *labels),
        "benchmark": frame("item_id long, text string", (1, passage)),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    expected_ids = [*range(1, 40), 101, 104, None]
    assert_rows(
        tokens.select("doc_id", "round_trips"),
        [(doc_id, True) for doc_id in expected_ids],
    )


def test_stages_handle_empty_tables_and_filters_preserve_schema(
    spark, corpus, frame, tmp_path
):
    docs = with_conflicting_columns(corpus([]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    frame("item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    *filtered_dfs, tokens = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes and df.isEmpty() for df in filtered_dfs)
    assert tokens.isEmpty()
