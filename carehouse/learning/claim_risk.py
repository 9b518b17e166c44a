"""Logistic regression model of each member's claim risk in a year, using features known before that year."""

import logging
from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.ages import calendar_age
from carehouse.functions.dates import days_between
from carehouse.functions.numbers import zero_if_null
from carehouse.learning.splits import TEST, TRAIN, holdout_split
from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize, create_scratch_folder
from carehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Output table for risk scores. Its metadata records the path of the model that produced them.
RISKS_TABLE = "member_claim_risks"

FEATURES = (
    "age",
    "claims_before",
    "claims_last_year",
    "visits_before",
    "visits_last_year",
    "ever_covered",
    "is_covered",
    "tenure",
    "cover_ahead",
    "lapse",
)

# Birth dates include placeholders, so ages are clamped to a plausible range. Nulls are imputed with a typical age.
_YOUNGEST, _TYPICAL_AGE, _OLDEST = 40, 72, 105


def risk_features(
    members: DataFrame,
    terms: DataFrame,
    consultas: DataFrame,
    claims: DataFrame,
    year: int,
) -> DataFrame:
    """Build each member's `FEATURES` as of the start of `year`, and the `had_claim` label for that year."""
    cutoff = date(year, 1, 1)

    def count_events(df: DataFrame, key: str, date_col: str, prefix: str) -> DataFrame:
        years_ago = year - F.year(date_col)
        return df.groupBy(key).agg(
            F.count_if(years_ago > 0).alias(f"{prefix}_before"),
            F.count_if(years_ago == 1).alias(f"{prefix}_last_year"),
            F.count_if(years_ago == 0).alias(f"{prefix}_in_year"),
        )

    coverage = (
        terms.filter(F.col("start_date") < cutoff)
        .groupBy("member_id")
        .agg(
            (days_between(F.min("start_date"), F.lit(cutoff)) / 365).alias(
                "years_joined"
            ),
            (days_between(F.lit(cutoff), F.max("end_date")) / 365).alias("years_left"),
        )
    )
    joined = (
        lookup_join(
            members,
            count_events(claims, "certificate_number", "occurrence_date", "claims"),
            "certificate_number",
        )
        .join(
            count_events(consultas, "member_id", "consultation_date", "visits"),
            "member_id",
            "left",
        )
        .join(coverage, "member_id", "left")
    )
    years_left = zero_if_null("years_left")
    derived = {
        "age": _clamp(
            F.coalesce(calendar_age("birth_date", cutoff), F.lit(_TYPICAL_AGE)),
            _YOUNGEST,
            _OLDEST,
        ),
        "ever_covered": F.isnotnull("years_joined"),
        "is_covered": years_left > 0,
        "tenure": F.log1p(zero_if_null("years_joined")),
        "cover_ahead": _clamp(years_left, 0, 1),
        "lapse": _clamp(-years_left, 0, 2),
    }
    features = [
        derived.get(name, F.log1p(zero_if_null(name))).cast("double").alias(name)
        for name in FEATURES
    ]
    return joined.select(
        "member_id", (zero_if_null("claims_in_year") > 0).alias("had_claim"), *features
    )


def train(examples: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit the model on `risk_features` output, save it to `path` or a temporary folder, and return it reloaded.

    A freshly fitted model references the session through its training summary, so it cannot be serialised for
    tasks once any job in the session has observed metrics.
    """
    path = path or f"{create_scratch_folder(examples.sparkSession, 'model')}/claim_risk"
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        _regression(),
    ]
    Pipeline(stages=stages).fit(examples.withColumn("label", _label())).save(path)
    return PipelineModel.load(path)


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted claim probability, `risk`, to `risk_features` output for any year."""
    return model.transform(features).select(
        *features.columns, vector_to_array("probability")[1].alias("risk")
    )


def train_and_score_members(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Fit the model on the training split, save it, and score all members."""
    examples = materialize(
        features.withColumn("data_split", holdout_split("member_id"))
    )
    train_df = examples.filter(F.col("data_split") == TRAIN)
    if train_df.isEmpty():
        path = None
        scored = examples.withColumn("risk", F.lit(0.5))
    else:
        path = f"{warehouse.root}/_models/claim_risk/{uuid4().hex}"
        scored = score(examples, train(train_df, path))
    risks = warehouse.replace(
        RISKS_TABLE,
        scored.select("member_id", "data_split", "had_claim", "risk"),
        model=path,
    )
    log.info("claim risk on held-out members: %s", holdout_metrics(risks))
    return risks


def holdout_metrics(risks: DataFrame) -> dict[str, float | None]:
    """Compute the mean risk, the share of members with a claim and the ROC AUC on the test split."""
    test_df = risks.filter(F.col("data_split") == TEST).withColumn("label", _label())
    metrics = (
        test_df.agg(
            F.avg("risk").alias("mean_risk"), F.avg("label").alias("claim_share")
        )
        .first()
        .asDict()
    )
    has_both_classes = metrics["claim_share"] not in (None, 0, 1)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
        if has_both_classes
        else None
    )
    return metrics | {"area_under_roc": auc}


def _regression() -> LogisticRegression:
    return LogisticRegression(family="binomial", regParam=0.01, tol=1e-4)


def _label() -> Column:
    return F.col("had_claim").cast("double")


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
