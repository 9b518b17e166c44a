"""Member segmentation by age and healthcare utilisation, for preventive care programmes."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carehouse.functions.numbers import TOTAL_TYPE, zero_if_null
from carehouse.operators.joins import lookup_join
from carehouse.session import run_concurrently
from carehouse.sources.scratch import materialize


def member_utilization(
    members: DataFrame, consultas: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each member's age, consultation count, claim count and total amount paid."""
    claim_totals = payments.groupBy("certificate_number").agg(
        F.count("*").alias("claims"), F.sum("paid").alias("paid")
    )
    visit_counts = consultas.groupBy("member_id").agg(F.count("*").alias("visits"))
    joined = lookup_join(members, claim_totals, "certificate_number").join(
        visit_counts, "member_id", "left"
    )
    return joined.select(
        "member_id",
        "age",
        zero_if_null("visits").alias("consultation_rows"),
        zero_if_null("claims").alias("claim_rows"),
        zero_if_null("paid").cast(TOTAL_TYPE).alias("paid_total"),
    )


def segment_members(utilization: DataFrame, k: int = 5, num_runs: int = 3) -> DataFrame:
    """Add a k-means `segment` to `member_utilization` output, using the lowest-cost model of `num_runs` runs.

    The features are age and the three log-transformed utilisation measures, each standardised.
    """
    utilization = materialize(utilization)
    if utilization.isEmpty():
        return utilization.withColumn("segment", F.lit(0))
    features_df = utilization.withColumn(
        "features", _standardised_features(utilization)
    )

    def fit_best_model(init_steps: int) -> KMeansModel:
        kmeans = partial(
            KMeans,
            k=k,
            initSteps=init_steps,
            maxIter=100,
            tol=0.002,
            predictionCol="segment",
        )
        fit_jobs = {
            str(seed): partial(kmeans(seed=seed).fit, features_df)
            for seed in range(num_runs)
        }
        return min(
            run_concurrently(utilization.sparkSession, fit_jobs).values(),
            key=lambda m: m.summary.trainingCost,
        )

    model = fit_best_model(init_steps=2)
    # With few initialisation steps, k-means can miss outliers when most members are identical, leaving a cluster empty.
    if sum(size > 0 for size in model.summary.clusterSizes) < k:
        model = fit_best_model(init_steps=2 * k)
    return model.transform(features_df).drop("features")


def _standardised_features(utilization: DataFrame) -> Column:
    """Build the z-scored feature vector. Null ages and zero-variance features are set to 0, the mean."""
    measures = ("consultation_rows", "claim_rows", "paid_total")
    features = [
        F.col("age").cast("double"),
        *[F.log1p(F.greatest(name, F.lit(0))) for name in measures],
    ]
    stats = utilization.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        zero_if_null((feature - mean) / stddev) if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return array_to_vector(F.array(*scaled))
