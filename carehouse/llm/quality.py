"""Page quality scoring with co-training.

One classifier uses a page's content and another only its metadata. In each round both score all unlabelled pages,
and each is retrained with the other's high-confidence pseudo-labels. Their probabilities are calibrated on held-out
labelled pages and combined into one score. See Blum and Mitchell, "Combining labeled and unlabeled data with
co-training", COLT 1998.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.llm.common.batches import (
    packed_rows,
    apply_text_udf,
    unpack_rows,
    with_struct_fields,
)
from carehouse.llm.common.logistic import LinearModel, fit_logistic, sigmoid
from carehouse.llm.common.sampling import bounded_sample, sample_labels
from carehouse.llm.quality_views import (
    CONTENT_WIDTH,
    METADATA_WIDTH,
    category_buckets,
    views,
)
from carehouse.sources.scratch import materialize

THRESHOLD = 0.5
VIEW_WIDTHS = {"content": CONTENT_WIDTH, "metadata": METADATA_WIDTH}

# Features range from 0 to 255, so these L2 penalties correspond to 0.03 and 1 for features scaled to [0, 1].
_VIEW_L2_PENALTIES = (0.03 * 255**2, 255**2)
_CALIBRATION_L2_PENALTY = 1.0
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. At most `labelled_rows` labels are used. Each of the `rounds` adds up to `rows_per_round`
    pseudo-labelled pages, sampled from those where one view reaches the calibrated `confidence` and the other does
    not confidently disagree.
    """

    categories: tuple[str, ...] = ("source", "lang")
    labelled_rows: int = 20_000
    rounds: int = 3
    rows_per_round: int = 3000
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    categories: tuple[str, ...]
    # The calibrated content and metadata classifiers, and the model that combines their log odds.
    classifiers: tuple[LinearModel, ...]
    combination: LinearModel
    # Number of pseudo-labels each classifier was trained on.
    pseudo_labels: tuple[int, ...]

    def view_log_odds(self, features: Sequence[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [
                classifier.log_odds(view)
                for classifier, view in zip(self.classifiers, features)
            ]
        )

    def score(self, texts: pa.Array, categories: pa.Array) -> pa.StructArray:
        log_odds = self.view_log_odds(views(texts, categories))
        scores = [*sigmoid(log_odds).T, sigmoid(self.combination.log_odds(log_odds))]
        return pa.StructArray.from_arrays(
            scores, ["content_score", "metadata_score", "score"]
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on partially labelled `docs`, where `labels` maps `doc_id` to a `quality` of 1 (good) or 0.

    Null and conflicting labels are ignored. Without labels, every page scores 0.5.
    """

    def extract_features(texts: pa.Array, categories: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            list(map(packed_rows, views(texts, categories))), list(VIEW_WIDTHS)
        )

    categories = category_buckets(config.categories)
    features = apply_text_udf(
        docs.sparkSession,
        extract_features,
        "content binary, metadata binary",
        "text",
        categories,
    )
    sampled_labels = sample_labels(labels, "quality", config.labelled_rows)
    pages = docs.select("doc_id", features.alias("views")).join(
        sampled_labels, "doc_id", "left"
    )
    pages = materialize(pages.select("doc_id", "views.*", "label"))

    labelled = _collect_pages(pages.filter(F.isnotnull("label")), config.labelled_rows)
    pseudo_labelled = [labelled.slice(0, 0) for _ in VIEW_WIDTHS]
    model = _fit_quality_model(labelled, pseudo_labelled, config.categories)
    for round_number in range(config.rounds):
        confident_pages = _sample_confident_pages(
            pages.filter(F.isnull("label")), model, config, round_number
        )
        view_labels = _pseudo_labels(
            model.view_log_odds(_unpack_features(confident_pages)), config.confidence
        )
        for view, pseudo_labels in enumerate(view_labels.T):
            examples = confident_pages.drop_columns("label").append_column(
                "label", pa.array(pseudo_labels, pa.int32())
            )
            pseudo_labelled[view] = pa.concat_tables(
                [pseudo_labelled[view], examples.filter(pseudo_labels >= 0)]
            )
        model = _fit_quality_model(labelled, pseudo_labelled, config.categories)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add each view's probability that the page is good, the combined `score`, and `kept` (`score >= threshold`).

    Null text is treated as empty, and a null category as a distinct value. All rows are preserved, including
    duplicates. Existing `content_score`, `metadata_score`, `score` and `kept` columns are overwritten.
    """
    return with_struct_fields(docs, _score_column(docs, model)).withColumn(
        "kept", F.col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` would flag as `kept`, unchanged. Does not shuffle."""
    return docs.filter(_score_column(docs, model)["score"] >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    result_type = "content_score double, metadata_score double, score double"
    return apply_text_udf(
        docs.sparkSession,
        model.score,
        result_type,
        "text",
        category_buckets(model.categories),
    )


def _pseudo_labels(log_odds: np.ndarray, confidence: float) -> np.ndarray:
    """Return the pseudo-label each view receives from the other for each page: 0, 1, or -1 for none."""
    predictions = np.where(sigmoid(np.abs(log_odds)) >= confidence, log_odds > 0, -1)
    other_view_predictions = predictions[:, ::-1]
    return np.where(
        predictions == 1 - other_view_predictions, -1, other_view_predictions
    )


def _sample_confident_pages(
    unlabelled: DataFrame,
    model: QualityModel,
    config: CoTrainingConfig,
    round_number: int,
) -> pa.Table:
    """Score all unlabelled pages and collect this round's sample of those with a pseudo-label for either view."""

    def filter_confident(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            view_labels = _pseudo_labels(
                model.view_log_odds(_unpack_features(batch)), config.confidence
            )
            yield batch.select(["doc_id"]).filter(view_labels.max(axis=1) >= 0)

    candidates = materialize(
        unlabelled.mapInArrow(filter_confident, unlabelled.select("doc_id").schema)
    )
    sampled_ids = bounded_sample(
        candidates, config.rows_per_round, "doc_id", F.lit(round_number)
    )
    return _collect_pages(
        unlabelled.join(F.broadcast(sampled_ids), "doc_id", "left_semi"),
        config.rows_per_round,
    )


def _fit_quality_model(
    labelled: pa.Table, pseudo_labelled: Sequence[pa.Table], categories: tuple[str, ...]
) -> QualityModel:
    is_holdout = np.arange(len(labelled)) % _CALIBRATION_STRIDE == 0
    train = labelled.filter(~is_holdout)
    holdout = labelled.filter(is_holdout)
    holdout_labels = holdout["label"].to_numpy()
    classifiers = []
    log_odds = []
    for view, (pseudo_examples, l2_penalty, holdout_features) in enumerate(
        zip(pseudo_labelled, _VIEW_L2_PENALTIES, _unpack_features(holdout))
    ):
        examples = pa.concat_tables([train, pseudo_examples])
        raw_model = fit_logistic(
            _unpack_features(examples)[view], examples["label"].to_numpy(), l2_penalty
        )
        platt = _fit_calibration(
            raw_model.log_odds(holdout_features)[:, None], holdout_labels
        )
        classifiers.append(
            LinearModel(
                platt.weights * raw_model.weights,
                platt.weights[0] * raw_model.bias + platt.bias,
            )
        )
        log_odds.append(classifiers[-1].log_odds(holdout_features))
    combination = _fit_calibration(np.column_stack(log_odds), holdout_labels)
    return QualityModel(
        categories, tuple(classifiers), combination, tuple(map(len, pseudo_labelled))
    )


def _fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit a logistic calibration model on columns of log odds. With few examples, it stays close to their mean."""
    mean_model = LinearModel(np.full(log_odds.shape[1], 1 / log_odds.shape[1]), 0.0)
    return fit_logistic(log_odds, labels, _CALIBRATION_L2_PENALTY, prior=mean_model)


def _collect_pages(pages: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` distinct pages in a deterministic order that is independent of partitioning."""
    return (
        pages.distinct()
        .orderBy(F.xxhash64("doc_id"), *VIEW_WIDTHS)
        .limit(limit)
        .toArrow()
    )


def _unpack_features(pages: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        unpack_rows(pages[view], np.uint8, width) for view, width in VIEW_WIDTHS.items()
    ]
