from collections import Counter

import corpus_pipeline
from orderloom.llm.queries import read_table
from orderloom.llm.token_shards import TokenShards
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize


def test_each_stage_removes_only_expected_rows(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    schema, row_counts, removed_by_stage = docs.dtypes, Counter(docs.collect()), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, previous_counts = materialize(stage(spark, docs, odd_corpus)), row_counts
        row_counts = Counter(docs.collect())
        assert docs.dtypes == schema and row_counts.keys() <= previous_counts.keys()
        removed_by_stage[name] = Counter(
            row.doc_id for row in (previous_counts - row_counts).elements()
        )

    assert removed_by_stage["language_id"] == Counter([100, 101, 102, 103])
    assert removed_by_stage["near_duplicates"] == Counter(
        [0, 2, 2, 105, 107, 2**40, None]
    )
    assert removed_by_stage["decontamination"] == Counter([109, 110])
    assert max(row_counts.values()) == 3
    sequences = corpus_pipeline.write_token_shards(spark, docs, odd_corpus).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        row.doc_id for row in row_counts
    }


def test_pipeline_writes_readable_shards(
    spark, small_export, empty_corpus, null_corpus, tmp_path
):
    output_dirs = {
        corpus: str(tmp_path / str(n))
        for n, corpus in enumerate([small_export, empty_corpus, null_corpus])
    }

    def run_and_count(corpus: str) -> tuple[int, int]:
        index_df = corpus_pipeline.run_pipeline(
            spark.newSession(), corpus, output_dirs[corpus]
        )
        return (
            index_df.count(),
            TokenShards.open(spark, output_dirs[corpus]).read().count(),
        )

    (index_count, read_count), *no_text_counts = run_concurrently(
        spark, run_and_count, output_dirs
    )
    assert index_count == read_count > 0 and no_text_counts == [(0, 0)] * 2
