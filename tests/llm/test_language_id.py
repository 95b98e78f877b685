from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from orderloom.llm.language_id import (
    LANE_BYTES,
    LanguageModel,
    LanguageIdentifier,
    cross_parse,
    build_suffix_automaton,
)
from orderloom.llm.queries import document_languages, read_table
from tests.llm.corpus import SYLLABLES, generate_text, create_texts_df


def count_phrases(text: str, reference: str) -> int:
    phrase_count = 0
    for chunk in (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ):
        while chunk:
            match_length = max(
                length
                for length in range(len(chunk) + 1)
                if chunk[:length] in reference
            )
            chunk, phrase_count = chunk[match_length + 1 :], phrase_count + 1
    return phrase_count


@settings(deadline=None, database=None)
@example("abcab", ["abcab" * 300, ""])
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abcd", max_size=40), min_size=1),
)
def test_suffix_automaton_finds_longest_matches(reference, texts):
    model = LanguageModel(
        "any", len(reference), build_suffix_automaton(reference.encode())
    )
    phrase_counts, _ = cross_parse(pa.array(texts), [model])
    assert phrase_counts[0].tolist() == [
        count_phrases(text, reference) for text in texts
    ]


def test_predicts_from_full_text_and_filters_unknown_languages(spark, odd_corpus):
    rng = Random(9)
    identifier = LanguageIdentifier.fit(read_table(spark, odd_corpus, "documents"))
    mixed_language_text = (
        f"{generate_text(rng, 3000, 'north')} {generate_text(rng, 9000, 'south')}"
    )
    texts = [
        *(generate_text(rng, 8, lang).upper() for lang in SYLLABLES),
        mixed_language_text,
        None,
        "",
        "12 + 3 € 😀",
        "ωψφχβγδ",
    ]
    docs = create_texts_df(spark, texts)
    predicted = [row.lang_pred for row in sorted(identifier.predict(docs).collect())]
    assert (
        predicted[:-1] == [*SYLLABLES, "south", "und", "und", "und"]
        and predicted[-1] in SYLLABLES
    )
    assert sorted(row.doc_id for row in identifier.keep_identified(docs).collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_held_out_accuracy_meets_threshold(spark, medium_export):
    docs = read_table(spark, medium_export, "documents")
    rows = (
        document_languages(spark, medium_export)
        .where("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
