"""Exact nearest-neighbor search within a maximum edit distance, without a cross join.

Take k + 1 non-overlapping n-grams of an entry. Each edit changes at most one of them, so a text within
k edits contains one unchanged, at most k positions from its position in the entry. Texts are therefore
compared only with entries that share such an n-gram. Each entry is indexed by its rarest n-grams, which
stops common suffixes such as 'del lado derecho' from producing a near-Cartesian join.

See Qin et al., "Efficient exact edit similarity query processing with the asymmetric signature scheme",
SIGMOD 2011.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize

_MAX_NGRAM_LENGTH = 4


def nearest_label(texts: DataFrame, entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the `label` and Levenshtein `distance` of the nearest entry for each distinct `text`.

    `entries` has `text` and `label` columns. Ties are broken by the smallest label. Texts with no entry
    within `max_edits` are omitted.
    """
    labels = materialize(entries.groupBy("text").agg(F.min("label").alias("label")))
    joined = texts.select("text").distinct().join(labels, "text", "left")
    exact_matches = joined.filter(F.isnotnull("label")).withColumn("distance", F.lit(0))

    within_max_length = (
        F.length("text") <= labels.agg(F.max(F.length("text"))).scalar() + max_edits
    )
    query_ngrams = _explode_ngrams(
        joined.filter(F.isnull("label") & within_max_length).select("text"), max_edits
    )
    position_diff = F.col("place") - F.col("entry_place")
    length_diff = F.col("length") - F.col("entry_length")
    # Edits before an n-gram account for its position shift; edits after it, for the remaining length difference.
    candidates = lookup_join(
        query_ngrams, _select_rarest_ngrams(labels, max_edits), "piece", "inner"
    ).filter(F.abs(position_diff) + F.abs(length_diff - position_diff) <= max_edits)
    scored = candidates.select(
        "text", "label", F.levenshtein("text", "entry", max_edits).alias("distance")
    )
    best_matches = (
        scored.filter("distance >= 0")
        .groupBy("text")
        .agg(F.min(F.struct("distance", "label")).alias("best"))
    )
    return exact_matches.unionByName(best_matches.select("text", "best.*"))


def _ngram_length(entry_length: Column, max_edits: int) -> Column:
    """Return the n-gram length for an entry. Very short entries use the empty n-gram, which all short texts share."""
    segment_length = F.floor(F.greatest(entry_length, F.lit(0)) / (max_edits + 1))
    return F.least(segment_length, F.lit(_MAX_NGRAM_LENGTH)).cast("int")


def _select_rarest_ngrams(labels: DataFrame, max_edits: int) -> DataFrame:
    length = F.col("entry_length")
    width = F.col("width")
    positions = F.when(width == 0, F.array(F.lit(1))).otherwise(
        F.sequence(F.lit(1), length - width + 1, width)
    )
    ngrams = (
        labels.select(
            F.col("text").alias("entry"),
            "label",
            F.length("text").alias("entry_length"),
        )
        .withColumn("width", _ngram_length(length, max_edits))
        .withColumn("entry_place", F.explode(positions))
        .withColumn("piece", F.substr("entry", "entry_place", "width"))
    )
    frequency_window = Window.partitionBy("entry").orderBy("count", "entry_place")
    return (
        lookup_join(ngrams, ngrams.groupBy("piece").count(), "piece")
        .withColumn("rarity", F.row_number().over(frequency_window))
        .filter(F.col("rarity") <= max_edits + 1)
        .select("piece", "entry_place", "entry_length", "entry", "label")
    )


def _explode_ngrams(texts: DataFrame, max_edits: int) -> DataFrame:
    length, width = F.col("length"), F.col("width")
    widths = F.sequence(
        _ngram_length(length - max_edits, max_edits),
        _ngram_length(length + max_edits, max_edits),
    )
    last_position = F.when(width == 0, 1).otherwise(length - width + 1)
    return (
        texts.withColumn("length", F.length("text"))
        .withColumn("width", F.explode(widths))
        .filter(width <= length)
        .withColumn("place", F.explode(F.sequence(F.lit(1), last_position)))
        .select(
            "text", "length", "place", F.substr("text", "place", "width").alias("piece")
        )
    )
