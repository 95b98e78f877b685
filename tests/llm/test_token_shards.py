from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.queries import TOKEN_RANKS_FILE
from orderloom.llm.storage import get_vocabulary_path
from orderloom.llm.token_shards import TokenShards
from orderloom.llm.tokens import Encoder, Vocabulary, permute
from tests.llm.corpus import generate_text, create_texts_df


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(get_vocabulary_path(TOKEN_RANKS_FILE))


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return Encoder(vocabulary), vocabulary.encoding()


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text("    \n\t  \x1cast'1.é😀", max_size=20), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encoders, texts):
    word_encoder, reference_encoder = encoders
    actual = [
        np.frombuffer(ids, vocabulary.dtype).tolist()
        for ids in word_encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        [*reference_encoder.encode_ordinary(text), vocabulary.end_id] for text in texts
    ]


def test_invalid_utf8_bytes_become_replacement_characters(vocabulary, encoders):
    # The input is intentionally invalid UTF-8.
    [ids] = encoders[0].encode(pa.array([b"a \xff b"]).view(pa.string())).to_pylist()
    assert (
        encoders[1].decode(np.frombuffer(ids, vocabulary.dtype)[:-1].tolist())
        == "a \ufffd b"
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_assigns_unique_slot_to_each_sequence(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_depends_on_key_but_not_input_order():
    indices = np.arange(5000)
    slots_a = permute(indices, 5000, "one")
    slots_b = permute(indices, 5000, "other")
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.06
    assert (permute(indices[::-7], 5000, "one") == slots_a[::-7]).all()


def test_shards_round_trip_support_resume_and_are_independent_of_partitioning(
    spark, vocabulary, tmp_path
):
    rng = Random(7)
    texts = [
        None,
        "",
        "<|endoftext|>",
        *(generate_text(rng, rng.randint(1, 80), "south") for _ in range(40)),
    ]

    def write_shards(name, num_partitions, waves):
        docs = (
            create_texts_df(spark, texts)
            .repartitionByRange(num_partitions, "doc_id")
            .sortWithinPartitions("doc_id")
        )
        TokenShards.write(
            docs,
            str(tmp_path / name),
            vocabulary,
            sequence_tokens=50,
            shard_sequences=16,
            waves=waves,
        )
        return [
            path.read_bytes() for path in sorted((tmp_path / name).glob("shard-*.bin"))
        ]

    shard_contents = write_shards("one", num_partitions=1, waves=1)
    assert shard_contents == write_shards("other", num_partitions=5, waves=3)
    assert {len(content) for content in shard_contents[:-1]} == {16 * 100}

    shards = TokenShards.open(spark, str(tmp_path / "other"))
    index = shards.index().orderBy("sequence").collect()
    tokens_by_slot = dict(shards.read().collect())
    assert (
        sorted(tokens_by_slot) == list(range(len(index))) != [row.slot for row in index]
    )
    assert all(
        sha256(shard_contents[row.shard][row.byte_offset :][:100]).hexdigest()
        == row.sha256
        for row in index
    )
    token_stream = np.concatenate(
        [tokens_by_slot[row.slot][: row.n_tokens] for row in index]
    )
    *documents, trailing_tokens = np.split(
        token_stream, np.flatnonzero(token_stream == vocabulary.end_id) + 1
    )
    assert vocabulary.encoding().decode_batch(
        [ids[:-1].tolist() for ids in documents]
    ) == [t or "" for t in texts]
    assert not len(trailing_tokens)
    assert dict(shards.read(from_slot=21).collect()) == {
        slot: ids for slot, ids in tokens_by_slot.items() if slot >= 21
    }
    assert shards.read(from_slot=len(index)).isEmpty()
