from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import frames
from orderloom.llm.storage import new_file
from orderloom.llm.words import (
    WHITESPACE_TRANSLATION,
    ALPHANUMERIC_TRANSLATION,
    Words,
    iter_text_slices,
)
from tests.llm.corpus import words_of
from tests.support.checks import get_query_plan

TOKENIZER_RULES = {
    r"[^\x20\x09-\x0D]+": WHITESPACE_TRANSLATION,
    r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+": ALPHANUMERIC_TRANSLATION,
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(" \t\n\x0b\x00\x1faZ9_.É 😀", max_size=12), min_size=1),
    st.sampled_from(list(TOKENIZER_RULES)),
)
def test_tokenization_matches_reference_regex(texts, pattern):
    words = Words.split(pa.array(["sliced off", *texts])[1:], TOKENIZER_RULES[pattern])
    tokens = words.strings().take(words.ids).to_pylist()
    assert [tokens[start:stop] for start, stop in pairwise(words.bounds)] == [
        words_of(text, pattern) for text in texts
    ]


def test_text_slices_respect_size_limit_without_splitting_long_texts():
    texts = pa.array(["aa", "bb", "c" * 50, "", "dd"])
    assert [
        texts[text_slice].to_pylist() for text_slice in iter_text_slices(texts, 5)
    ] == [["aa", "bb"], ["c" * 50], ["", "dd"]]


def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    df = spread_spark.range(9000).withColumn("k", F.expr("if(id % 3 = 0, 0, id)"))
    lookup = spread_spark.range(0, 9000, 2).selectExpr("id AS k", "-id AS found")
    joined = frames.join_lookup(df, lookup, ["k"], spread_by="id", how="left")
    assert "Broadcast" not in get_query_plan(joined)
    result = joined.withColumn("task", F.spark_partition_id()).collect()
    assert len(result) == 9000 and all(
        row.found == (None if row.k % 2 else -row.k) for row in result
    )
    assert len({row.task for row in result if row.k == 0}) == 8


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", 64)
    candidates, unmatched = frames.split_by_bloom_filter(
        spark.range(20_480), spark.range(0, 20_480, 20), "id"
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in (candidates, unmatched)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_480))
    assert (
        all(row_id % 20 for row_id in unmatched_ids)
        and len(unmatched_ids) > 0.8 * 19_456
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("max_sieved_rows", [0, 1000])
def test_join_wide_returns_same_rows_with_and_without_bloom_filter(
    spread_spark, monkeypatch, how, max_sieved_rows
):
    for name, value in {
        "MAX_BROADCAST_ROWS": 0,
        "SIEVE_WORDS": 4,
        "MAX_SIEVED_ROWS": max_sieved_rows,
    }.items():
        monkeypatch.setattr(frames, name, value)
    df = spread_spark.range(0, 600, 1, 2).selectExpr(
        "id", "struct(nullif(id % 200, 0) AS n) AS key"
    )
    lookup = spread_spark.range(0, 300, 3, 1).selectExpr(
        "struct(nullif(id, 0) AS n) AS key", "id AS found"
    )
    joined = frames.join_wide(df, lookup, "key", how).collect()
    expected_match_flags = {
        "inner": [True],
        "left": [True, False],
        "left_anti": [False],
    }[how]
    assert sorted((row.id, row.asDict().get("found")) for row in joined) == [
        (n, None if n % 200 % 3 else n % 200)
        for n in range(600)
        if (n % 200 % 3 == 0) in expected_match_flags
    ]


def test_failed_write_leaves_no_output_file_and_retry_succeeds(tmp_path):
    with pytest.raises(ConnectionError), new_file(
        tmp_path.as_uri(), "data.bin"
    ) as file:
        file.write(b"half")
        raise ConnectionError("executor lost for the test")
    assert not (tmp_path / "data.bin").exists()
    for _ in range(2):
        with new_file(tmp_path.as_uri(), "data.bin") as file:
            file.write(b"whole")
    assert (tmp_path / "data.bin").read_bytes() == b"whole"
