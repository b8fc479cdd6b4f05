"""Corpus operators with their production settings, exposed as ``(spark, data_dir)`` queries over a table directory.

Queries for operators that rewrite text return sizes and digests, which are the values compared when auditing a run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
)

from tillwise.llm import (
    bpe,
    curriculum,
    frames,
    language,
    neighbours,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from tillwise.sources.tables import get_table_path

# Decreasing, increasing and mid-training peak schedules, with mean source weights of 3, 1 and 2 respectively.
TRAINING_CURRICULUM = curriculum.Curriculum(
    curriculum.round_robin_schedules((4, 3, 2), (0.5, 1, 1.5), (1.5, 2.5, 1.5)),
    budget=1.5,
    max_epochs=2,
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. The split is deterministic, and null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold (1 of 5)."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of all repeated 400-byte substrings."""
    return suffix_dedup.remove_repeated_bytes(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for the removal of all repeated 35-word sequences."""
    deduped_df = substring_dedup.remove_repeated_words(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    kept_words = array_join(
        regexp_extract_all(frames.text_or_empty(), lit(frames.WORD_PATTERN), 0), " "
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document the training curriculum samples, and its first position in training."""
    plan = curriculum.plan_mix(read_corpus_table(spark, data_dir), TRAINING_CURRICULUM)
    first_position = get("positions", 0).alias("first_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


def tokenization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return bpe.round_trip(
        read_corpus_table(spark, data_dir), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (1 of 3)."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(1, 3))
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
