"""Diagnosis code classifier trained on manually labelled notes, so that no note has to leave the cluster.

Each unigram and bigram votes for the code it most often co-occurs with, weighted by how reliably it
predicts that code. The model is therefore a table with one row per term. Training takes two
aggregations and scoring takes one join, regardless of the number of codes.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.text import fold
from carehouse.learning.splits import TEST, TRAIN, UNLABELLED, holdout_split
from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize
from carehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "note_coder_votes"
PREDICTIONS_TABLE = "note_code_predictions"

_WORD_OR_CODE = r"[a-z]\d\d(?:\.?\d)?|[a-z]{3,}"
# Every note has the empty term, so its label is the majority class, used as the fallback when no term votes.
_EMPTY_TERM = ""
# At most 10,000 terms can exceed this relative frequency, so they are safe to broadcast.
_COMMON_TERM_THRESHOLD = 1e-4
# Added to each term's count to down-weight rare terms.
_SMOOTHING = 0.5
# Votes are scaled to integers so that their sum does not depend on row order.
_VOTE_SCALE = 1_000_000


def train(examples: DataFrame) -> DataFrame:
    """Learn each term's `label`, `precision` and `vote` from `closure_json` and `label`. Null is a valid label."""
    counts = materialize(
        _explode_terms(examples, "label").groupBy("term", "label").count()
    )
    label_counts = counts.filter(F.col("term") == _EMPTY_TERM)
    priors = label_counts.select(
        "label", (F.col("count") / _total(label_counts)).alias("share")
    )
    top_labels = counts.groupBy("term").agg(
        F.max(F.struct("count", "label"))["label"].alias("label"),
        (F.max("count") / (F.sum("count") + _SMOOTHING)).alias("precision"),
        F.sum("count").alias("count"),
    )
    gain_over_prior = F.greatest(
        F.try_divide(F.col("precision") - F.col("share"), 1 - F.col("share")), F.lit(0)
    )
    return lookup_join(top_labels, priors, "label", match_nulls=True).select(
        "term",
        "label",
        "precision",
        F.floor(gain_over_prior**4 * _VOTE_SCALE).alias("vote"),
        (F.col("count") / _total(counts)).alias("frequency"),
    )


def predict(notes: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each note's label by weighted vote and drop the note text. Expects one row per `consulta_id`.

    The `confidence` is the highest precision among the terms that voted for the predicted label.
    """
    # Most words in a note are frequent terms with zero weight. Filter them out first to reduce the shuffle.
    stop_terms = model.filter(
        (F.col("vote") == 0) & (F.col("frequency") > _COMMON_TERM_THRESHOLD)
    ).select("term")
    filtered_terms = _explode_terms(notes, "consulta_id").join(
        F.broadcast(stop_terms), "term", "left_anti"
    )
    top_vote = F.max(F.struct("vote", "precision", "label"))
    top_labels = (
        lookup_join(filtered_terms, model.filter("vote > 0"), "term", "inner")
        .groupBy("consulta_id", "label")
        .agg(F.sum("vote").alias("vote"), F.max("precision").alias("precision"))
        .groupBy("consulta_id")
        .agg(top_vote.alias("winner"))
    )
    pred = F.coalesce(
        "winner", model.filter(F.col("term") == _EMPTY_TERM).agg(top_vote).scalar()
    )
    return (
        notes.join(top_labels, "consulta_id", "left")
        .withColumns(
            {
                "predicted_cie10": pred["label"],
                "confidence": F.coalesce(pred["precision"], F.lit(0.0)),
            }
        )
        .drop("closure_json", "winner")
    )


def code_notes(
    warehouse: Warehouse, consultas: DataFrame, labels: DataFrame
) -> DataFrame:
    """Fit the model on the training split of the labelled notes, save it, and predict a code for every note."""
    splits = labels.select(
        "consulta_id",
        F.col("cie10").alias("label"),
        holdout_split("consulta_id").alias("split"),
    )
    notes = (
        consultas.filter(F.isnotnull("closure_json"))
        .groupBy("consulta_id")
        .agg(F.min("closure_json").alias("closure_json"))
        .join(splits, "consulta_id", "left")
        .withColumn("data_split", F.coalesce("split", F.lit(UNLABELLED)))
    )
    notes = materialize(notes)
    model = warehouse.replace(
        MODEL_TABLE, train(notes.filter(F.col("data_split") == TRAIN))
    )
    predictions = warehouse.replace(
        PREDICTIONS_TABLE, predict(notes.drop("label", "split"), model)
    )
    log.info(
        "note coder accuracy on held-out notes: %s",
        held_out_accuracy(predictions, labels),
    )
    return predictions


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> float | None:
    """Return the accuracy on the test split, or None if the split is empty."""
    test_df = predictions.filter(F.col("data_split") == TEST).join(
        labels, "consulta_id"
    )
    return test_df.agg(
        F.avg(F.equal_null("predicted_cie10", "cie10").cast("int"))
    ).first()[0]


def _total(counts: DataFrame) -> Column:
    return counts.agg(F.sum("count")).scalar()


def _explode_terms(notes: DataFrame, *keep_cols: str) -> DataFrame:
    tokenized = notes.select(
        *keep_cols,
        F.regexp_extract_all(
            fold(F.col("closure_json")), F.lit(_WORD_OR_CODE), 0
        ).alias("words"),
    )
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda w1, w2: F.concat_ws(" ", w1, w2),
    )
    terms = F.array_distinct(F.concat(F.array(F.lit(_EMPTY_TERM)), "words", bigrams))
    return tokenized.select(*keep_cols, F.explode(terms).alias("term"))
