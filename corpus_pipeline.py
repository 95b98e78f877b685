"""Corpus pipeline that turns raw documents into shuffled token shards.

Each stage takes the session, the previous stage's output and the corpus folder. Its result is checkpointed
to shared storage before the next stage starts, so losing an executor never recomputes an earlier stage.
All stages but the last preserve the input schema, including extra columns, and an empty input gives an
empty result. Null ids, languages and sources are treated as regular values.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.frames import workspace
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.language_id import LanguageIdentifier
from orderloom.llm.mixing import apply_mix, plan_mix
from orderloom.llm.queries import SOURCE_WEIGHTS, TOKEN_RANKS_FILE, read_table
from orderloom.llm.storage import get_vocabulary_path
from orderloom.llm.token_shards import TokenShards
from orderloom.llm.tokens import Vocabulary
from orderloom.sources.scratch import materialize, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no labelled language with probability above 0.5."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity on five-word shingles, keeping the smallest id per connected component."""
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one_per_component(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, using each row at most three times. Rows without words are dropped."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards in training order and return the sequence index."""
    vocabulary = Vocabulary.from_rank_file(get_vocabulary_path(TOKEN_RANKS_FILE))
    return TokenShards.write(
        docs, folder or create_scratch_folder(spark).path, vocabulary
    ).index()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Shards go to ``folder``, or by default to a scratch folder deleted on exit."""
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        previous_outputs = []
        for _, stage in transform_stages:
            docs = scratch.write(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(write_stage(spark, docs, sf_dir, folder))
