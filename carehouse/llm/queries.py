"""Job entry points that run the corpus operators on a directory of Parquet tables.

`documents` has doc_id, text, lang, source and n_chars. `labels` has binary `quality` and `toxic` labels for a subset
of them. `benchmark` has item_id and text, and `embeddings` has vec_id and embedding. Jobs that train a model flag a
fixed fold as `held_out` and exclude its labels from training, so their output can also be used for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.llm.bpe import Vocabulary, encode_texts
from carehouse.llm.common.sampling import in_fold
from carehouse.llm.decontamination import completion_items, flag_leaks
from carehouse.llm.language_id import identify_languages, train_language_model
from carehouse.llm.near_duplicates import Similarity, near_duplicate_groups
from carehouse.llm.neighbours import build_index, nearest_neighbours
from carehouse.llm.ppm import ppm_scores
from carehouse.llm.quality import score_quality, train_quality_model
from carehouse.llm.toxicity import score_toxicity, train_toxicity_model
from carehouse.llm.unigram import unigram_scores
from carehouse.operators.frames import repartition_if_small
from carehouse.operators.joins import lookup_join

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM model (`score`) and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    baseline = unigram_scores(docs, ~held_out)
    ppm = ppm_scores(docs, ~held_out)
    return lookup_join(baseline, ppm, ["doc_id", "text_hash"], match_nulls=True).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("log10_probability").alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the 0.7 threshold."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on four-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), Similarity(shingle_words=4)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours by inner product of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items, with the matched items and their question and answer overlap."""
    return flag_leaks(
        read_documents(spark, data_dir),
        completion_items(read_table(spark, data_dir, "benchmark")),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality under the content, metadata and combined models."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    scored = score_quality(
        docs,
        train_quality_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "kept",
        "content_score",
        "metadata_score",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encode_texts(
        read_documents(spark, data_dir), multilingual_vocabulary(), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (
    language_model_scores,
    toxicity_scores,
    near_duplicate_components,
    embedding_neighbours,
    benchmark_contamination,
    document_languages,
    quality_scores,
    token_digests,
)


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token multilingual vocabulary from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / MULTILINGUAL_RANKS
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
