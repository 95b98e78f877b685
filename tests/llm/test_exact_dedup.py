from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm.exact_dedup import (
    HashIndex,
    _build_collision_chains,
    _hash_documents,
    _route_to_buckets,
    drop_exact_duplicates,
)
from orderloom.llm.queries import read_table
from tests.llm.corpus import make_edge_case_documents, create_texts_df

TEXTS = ["hot" if n % 3 == 0 else f"text {n % 700}" for n in range(1500)] + [
    "Hot",
    "hot ",
    "é",
    "é",
]


def expected_entries():
    last_ids = {text: n for n, text in enumerate(TEXTS)}
    group_sizes = Counter(TEXTS)
    return [
        (n, last_ids[text], group_sizes[text], n == last_ids[text])
        for n, text in enumerate(TEXTS)
    ]


def entries(index):
    return sorted(
        index.entries().select("doc_id", "keep_id", "group_size", "kept").collect()
    )


def test_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path):
    index = HashIndex.build(
        create_texts_df(spark, TEXTS), str(tmp_path), bucket_bytes=900
    )
    assert entries(index) == expected_entries()

    directory = index.directory().collect()
    global_depth = max(row.depth for row in directory)
    assert sorted(row.slot for row in directory) == list(
        range(2**global_depth, 2 ** (global_depth + 1))
    )
    assert all(
        row.slot >> (global_depth - row.depth) == row.bucket for row in directory
    )
    assert (
        min(row.depth for row in directory) < global_depth
        and max(row.pages for row in directory) >= 10
    )
    assert (
        max(
            Counter(
                row.bucket for row in index.entries().where("kept").collect()
            ).values()
        )
        <= 900 // 34
    )

    lookup_df = HashIndex(spark, str(tmp_path)).find(
        create_texts_df(spark, ["hot", "unseen", None])
    )
    assert sorted(lookup_df.collect()) == [
        (0, True, 1497),
        (1, False, None),
        (2, False, None),
    ]


@pytest.mark.parametrize("bucket_bytes", [900, 1 << 20])
def test_hash_collisions_are_resolved_by_byte_comparison(spark, bucket_bytes):
    docs = create_texts_df(spark, TEXTS)
    index = HashIndex.build(
        docs,
        bucket_bytes=bucket_bytes,
        text_hash=lambda text: F.xxhash64(F.length(text)),
    )
    assert entries(index) == expected_entries()


def test_deduplication_keeps_one_full_row_per_text(spark, odd_corpus):
    docs = read_table(spark, odd_corpus, "documents")
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {row[1] or "" for row in make_edge_case_documents()}
    )


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicates_with_same_id_are_spread_across_pages_and_deduplicated(
    spread_spark, doc_id
):
    docs = spread_spark.range(0, 3000, 1, 12).withColumns(
        {"doc_id": F.lit(doc_id).cast("long"), "text": F.lit("hot")}
    )
    index = HashIndex.build(docs, bucket_bytes=900)
    assert Counter(entries(index)) == {
        (doc_id, doc_id, 3000, False): 2999,
        (doc_id, doc_id, 3000, True): 1,
    }
    page_counts_df = (
        _build_collision_chains(
            _route_to_buckets(_hash_documents(docs, F.xxhash64), index.directory())
        )
        .groupBy("page")
        .count()
    )
    assert max(row["count"] for row in page_counts_df.collect()) <= 750
