"""Prepare a training corpus: remove toxic, low-quality, near-duplicate and contaminated documents, then tokenise.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` contains the
`labels` and `benchmark` tables. Every stage but the last returns the retained rows unchanged, including any extra
columns. Null text is treated as empty, other nulls never cause a row to be dropped unless the stage says so, and
every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.llm.bpe import encode_texts
from carehouse.llm.common.batches import clean_text
from carehouse.llm.decontamination import completion_items, drop_leaks
from carehouse.llm.near_duplicates import drop_near_duplicates
from carehouse.llm.quality import drop_low_quality, train_quality_model
from carehouse.llm.queries import multilingual_vocabulary, read_table
from carehouse.llm.toxicity import drop_toxic, train_toxicity_model
from carehouse.operators.frames import repartition_if_small
from carehouse.sources.scratch import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Duplicate rows are all kept or all dropped."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely low quality than high quality.

    Nothing is dropped if there are no labels. Duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each cluster of near-duplicate documents.

    Documents are linked at 80% overlap of their five-word shingles. Rows without an id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain most of a benchmark item, its long answer or a long excerpt.

    Duplicate rows are all kept or all dropped.
    """
    return drop_leaks(docs, completion_items(read_table(spark, sf_dir, "benchmark")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `round_trip` (whether the tokens decode to the text) per row."""
    return encode_texts(
        docs.select("doc_id", clean_text()), multilingual_vocabulary(), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(
            spark, partial(stage, spark, repartition_if_small(docs), sf_dir)
        )
    return docs
