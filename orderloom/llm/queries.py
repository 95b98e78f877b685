"""Queries that run each operator with its production parameters on the tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.decontamination import detect_contamination
from orderloom.llm.exact_dedup import HashIndex
from orderloom.llm.html_extraction import extract_main_text
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.language_id import LanguageIdentifier
from orderloom.llm.lattice import Pieces
from orderloom.llm.lm_scoring import SubwordModel
from orderloom.llm.mixing import plan_mix
from orderloom.llm.quality import QualityClassifier
from orderloom.llm.storage import get_vocabulary_path
from orderloom.llm.token_shards import TokenShards
from orderloom.llm.tokens import Vocabulary
from orderloom.llm.warc import read_archived_pages, write_archives
from orderloom.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.7
TOKEN_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SUBWORD_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{table_name}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def exact_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's canonical id, duplicate group size and text digest."""
    return (
        HashIndex.build(read_table(spark, corpus, "documents"))
        .entries()
        .drop("bucket", "key")
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items matched."""
    report = detect_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    plan = plan_mix(read_table(spark, corpus, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (Jaccard >= 0.9 on three-word shingles)."""
    components = JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_table(spark, corpus, "documents")
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def archive_round_trip(
    spark: SparkSession, corpus: str, folder: str | None = None
) -> DataFrame:
    """Write pages to WARC files and read them back. Without ``folder``, the files are deleted on application exit."""
    archives = write_archives(
        read_table(spark, corpus, "pages"), folder or create_scratch_folder(spark).path
    )
    return read_archived_pages(archives).drop("url")


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, corpus, "documents")
    held_out = _is_held_out(4, 2)
    model = QualityClassifier.fit(
        docs, read_table(spark, corpus, "labels").where(~held_out), metadata=["n_chars"]
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out, "score", predicted.alias("predicted")
    )


def training_sequences(
    spark: SparkSession,
    corpus: str,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token shards to ``folder`` and return each training sequence's location and source documents.

    If no folder is given, the shards are deleted on application exit.
    """
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    # The partition id only breaks ties between duplicate rows, letting them span tasks without changing the output.
    docs = docs.orderBy("doc_id", F.xxhash64("text"), F.spark_partition_id())
    vocabulary = Vocabulary.from_rank_file(
        get_vocabulary_path(TOKEN_RANKS_FILE, tokenizers)
    )
    return TokenShards.write(
        docs, folder or create_scratch_folder(spark).path, vocabulary
    ).index()


def document_likelihoods(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under subword and word models trained with one seventh held out."""
    docs = read_table(spark, corpus, "documents")
    held_out = _is_held_out(7, 2)
    pieces = Pieces.from_sentencepiece(
        get_vocabulary_path(SUBWORD_MODEL_FILE, tokenizers)
    )
    model = SubwordModel.fit(docs.where(~held_out), pieces)
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def page_main_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, notices, adverts and comments."""
    extracted = extract_main_text(read_table(spark, corpus, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, corpus, "documents")
    held_out = _is_held_out(3, 1)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score")
