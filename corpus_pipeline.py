"""Five-stage pipeline that turns raw documents into tokenized training data, persisting each stage's output.

Every stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from tillwise.llm import bpe, curriculum, frames, language, simhash, suffix_dedup
from tillwise.llm.queries import TRAINING_CURRICULUM, read_corpus_table
from tillwise.scratch import new_scratch_path
from tillwise.session import build_session

# Roughly 50 short words, including spaces.
MIN_PASSAGE_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop documents that match no known language.

    Null texts and texts with no letters are dropped. If no document has a label, the result is empty.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each group of exact or near duplicates. Identical rows count as duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of at least ``MIN_PASSAGE_BYTES`` and drop documents left empty by the removal."""
    deduped_df = suffix_dedup.remove_repeated_bytes(
        _wrap_original_row(docs), MIN_PASSAGE_BYTES
    )
    filtered_df = deduped_df.filter((size("removed_spans") == 0) | (col("text") != ""))
    return _unwrap_original_row(filtered_df).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents per the curriculum, in training order. Documents with no words are excluded."""
    return _unwrap_original_row(
        curriculum.mix(_wrap_original_row(docs), TRAINING_CURRICULUM)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and flag whether they decode back to it. Null texts yield no tokens.

    ``training_order`` is the row's index in the persisted mix, or null if ``docs`` is not a persisted table.
    """
    return bpe.round_trip(
        curriculum.with_training_order(docs), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        "training_order",
        "lang",
        "source",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == frames.text_or_empty()).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output to shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into tokenized training data."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result, in Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Pack the row into a struct, with its text blanked, so operator outputs cannot overwrite same-named columns."""
    return docs.select(
        "doc_id",
        "text",
        "source",
        struct("*").withField("text", lit("")).alias("original"),
    )


def _unwrap_original_row(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("original").withField("text", col("text")).alias("updated")
    ).select("updated.*")


if __name__ == "__main__":
    main()
