"""Join-based phrase matching over tokenized text, for a dictionary of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize


def find_phrases(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per occurrence of a phrase in a text, including nested and overlapping matches.

    Both inputs need a `words` array column. The result has their other columns and the phrase's `word_count`.
    Each token generates one candidate per distinct length of the phrases starting with it, not one per phrase.
    """
    label_cols = [name for name in dictionary.columns if name != "words"]
    passthrough_cols = [name for name in texts.columns if name != "words"]
    phrases = materialize(
        dictionary.filter(F.size("words") > 0)
        .select(
            *label_cols,
            F.array_join("words", " ").alias("phrase"),
            F.size("words").alias("word_count")
        )
        .distinct()
    )
    prefix_index = materialize(
        phrases.select(
            F.substring_index("phrase", " ", 1).alias("word"), "word_count"
        ).distinct()
    )
    max_word_count = prefix_index.agg(F.max("word_count")).first()[0] or 1

    tokens = texts.select("*", F.posexplode("words").alias("place", "word")).select(
        *passthrough_cols,
        "word",
        F.slice("words", F.col("place") + 1, max_word_count).alias("ahead")
    )
    candidates = lookup_join(tokens, prefix_index, "word", "inner").select(
        *passthrough_cols,
        "word_count",
        F.array_join(F.slice("ahead", 1, F.col("word_count")), " ").alias("phrase")
    )
    return lookup_join(candidates, phrases, ["phrase", "word_count"], "inner").select(
        *passthrough_cols, *label_cols, "word_count"
    )
