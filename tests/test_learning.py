"""Tests for ML model quality on held-out data and for data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from carehouse.learning import claim_risk, note_coder, queries
from carehouse.learning.forecast import forecast_consultations
from carehouse.learning.segments import segment_members
from carehouse.snapshot import Snapshot
from tests.statements import statement
from tests.support import (
    assert_same_rows,
    make_df,
    read_input,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)


@pytest.fixture(scope="module")
def medium():
    return sample_dir("sf0.01")


def test_note_coder_outperforms_majority_class_baseline(spark, medium):
    labels = {
        row["consulta_id"]: row["cie10"] for row in read_input(medium, "note_labels")
    }
    predictions = collect_sorted_rows(queries.note_code_classifier(spark, medium))
    ids_with_note = {
        row["id"]
        for row in read_input(medium, "consultas")
        if row["closure"] is not None
    }
    splits = {
        key: "unlabelled" if key not in labels else "train" if key % 5 else "test"
        for key in ids_with_note
    }
    assert [row[:2] for row in predictions] == sorted(splits.items())

    train_label_counts = Counter(
        labels[key] for key, split in splits.items() if split == "train"
    )
    assert all(
        code in train_label_counts and 0 <= confidence <= 1
        for _, _, code, confidence in predictions
    )
    test_pairs = [
        (labels[key], code) for key, split, code, _ in predictions if split == "test"
    ]
    baseline = np.mean(
        [label == train_label_counts.most_common(1)[0][0] for label, _ in test_pairs]
    )
    assert np.mean([label == code for label, code in test_pairs]) > baseline + 0.35


def test_note_coder_ignores_held_out_labels_and_is_deterministic(
    spark, warehouse, messy
):
    snapshot = Snapshot(spark, messy)
    labels = snapshot.raw("note_labels")
    predictions = collect_sorted_rows(
        note_coder.code_notes(warehouse, snapshot.consultas, labels)
    )
    corrupted_labels = labels.withColumn(
        "cie10", F.when(F.col("consulta_id") % 5 == 0, "X99").otherwise(F.col("cie10"))
    )
    assert (
        collect_sorted_rows(
            note_coder.code_notes(
                warehouse, snapshot.consultas.repartition(3), corrupted_labels
            )
        )
        == predictions
    )

    notes = dict(
        collect_sorted_rows(
            run_sql("SELECT id, min(closure) FROM consultas GROUP BY id", messy)
        )
    )
    assert len({(notes[row[0]], *row[2:]) for row in predictions}) == len(
        {notes[row[0]] for row in predictions}
    )

    untrained_df = note_coder.code_notes(
        warehouse, snapshot.consultas, labels.where("false")
    )
    assert collect_sorted_rows(untrained_df) == [
        (row[0], "unlabelled", None, 0.0) for row in predictions
    ]


def test_claim_risk_meets_auc_and_calibration_thresholds(spark, medium):
    risks = queries.member_claim_risk(spark, medium).toPandas()
    claimants_sql = f"SELECT certificate_number FROM ({statement('silver_claims')}) WHERE year(occurrence_date) = 2025"
    outcomes_sql = f"SELECT id, coalesce(numero_certificado IN ({claimants_sql}), false) AS had_claim FROM certificates"
    assert sorted(zip(risks.member_id, risks.had_claim)) == collect_sorted_rows(
        run_sql(outcomes_sql, medium)
    )

    test_set = risks[risks.data_split == "test"]
    positive_scores = test_set.risk[test_set.had_claim].to_numpy()
    negative_scores = test_set.risk[~test_set.had_claim].to_numpy()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.72
    assert abs(test_set.risk.mean() - test_set.had_claim.mean()) < 0.05


def test_claim_risk_scores_in_session_with_observed_metrics(spark, warehouse):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    had_claim = F.col("id") % 2 == 0
    features = [had_claim.cast("double").alias(name) for name in claim_risk.FEATURES]
    members = spark.range(20).select(
        F.col("id").alias("member_id"), had_claim.alias("had_claim"), *features
    )
    risks = claim_risk.train_and_score_members(warehouse, members).collect()
    assert len(risks) == 20 and all((row.risk > 0.5) == row.had_claim for row in risks)


def test_claim_risk_has_no_leakage_from_target_year_or_held_out_labels(
    spark, warehouse, messy
):
    snapshot = Snapshot(spark, messy)
    features = claim_risk.risk_features(
        snapshot.silver_members,
        snapshot.terms,
        snapshot.consultas,
        snapshot.claims,
        2025,
    )
    history_dfs = (
        snapshot.terms.where("year(start_date) < 2025"),
        snapshot.consultas.where("year(consultation_date) < 2025"),
        snapshot.claims.where("year(occurrence_date) < 2025"),
    )
    history_only_features = claim_risk.risk_features(
        snapshot.silver_members, *history_dfs, 2025
    )
    assert collect_sorted_rows(
        history_only_features.drop("had_claim")
    ) == collect_sorted_rows(features.drop("had_claim"))

    risks = collect_sorted_rows(
        claim_risk.train_and_score_members(warehouse, features).select(
            "member_id", "risk"
        )
    )
    saved_model = PipelineModel.load(warehouse.notes(claim_risk.RISKS_TABLE)["model"])
    assert_same_rows(
        claim_risk.score(features, saved_model).select("member_id", "risk"), risks
    )
    flipped_labels_df = features.withColumn(
        "had_claim", F.col("had_claim") != (F.col("member_id") % 5 == 0)
    )
    assert_same_rows(
        claim_risk.train_and_score_members(warehouse, flipped_labels_df).select(
            "member_id", "risk"
        ),
        risks,
    )

    for degenerate_df in (history_only_features, features.where("member_id = 5")):
        assert all(
            0 <= row.risk <= 1
            for row in claim_risk.train_and_score_members(
                warehouse, degenerate_df
            ).collect()
        )


@pytest.mark.parametrize("data", ["medium", "messy"])
def test_segments_converge_with_low_within_cluster_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    members = queries.member_segments(spark, data_dir).toPandas()
    usage_cols = ["member_id", "consultation_rows", "claim_rows", "paid_total"]
    expected = run_sql(statement("member_summary"), data_dir).select(usage_cols)
    assert sorted(
        members[usage_cols].itertuples(index=False, name=None)
    ) == collect_sorted_rows(expected)

    features = np.log1p(members[usage_cols[1:]].astype(float).clip(lower=0)).assign(
        age=members.age
    )
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = points.groupby(members.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == members.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(members)), members.segment].sum()
        <= 0.5 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "visits",
    [[0, 1, 2] * 10, [1000] * 2000 + [0, 1001, 1002, 10**9]],
    ids=["three", "five"],
)
def test_few_distinct_feature_vectors_get_one_segment_each(spark, visits):
    schema = "member_id long, age long, consultation_rows long, claim_rows long, paid_total long"
    usage_df = make_df(
        spark,
        schema,
        [(member_id, None, count, 7, -1) for member_id, count in enumerate(visits)],
    )
    segments = collect_sorted_rows(
        segment_members(usage_df).select("consultation_rows", "segment").distinct()
    )
    assert (
        len(segments) == len({segment for _, segment in segments}) == len(set(visits))
    )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_forecast_matches_ordinary_least_squares_fit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    end_date = date(2025, 12, 31)
    visits = collect_sorted_rows(
        run_sql(statement("silver_consultas"), data_dir).select(
            ["specialty", "consultation_date"]
        )
    )
    counts = Counter(visit for visit in visits if visit[1] and visit[1] <= end_date)
    start_date = min(day for _, day in counts)
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 91)
    ]
    design_matrix = np.array(
        [
            [n, *np.eye(12)[day.month - 1], *np.eye(7)[day.weekday()][1:]]
            for n, day in enumerate(days)
        ]
    )

    expected = []
    for specialty in {specialty for specialty, _ in counts} - {None}:
        coefficients = np.linalg.lstsq(
            design_matrix[:-90], [counts[specialty, day] for day in days[:-90]]
        )[0]
        expected += [
            (specialty, day, max(float(value), 0.0))
            for day, value in zip(days[-90:], design_matrix[-90:] @ coefficients)
        ]
    assert_same_rows(queries.consultation_forecast(spark, data_dir), expected)


@pytest.mark.parametrize(("history_days", "has_values"), [(729, False), (730, True)])
def test_forecast_requires_two_years_of_history(spark, history_days, has_values):
    end_date = date(2025, 12, 31)
    start_date = end_date - timedelta(history_days - 1)
    visits = make_df(
        spark,
        "specialty string, consultation_date date",
        [(None, start_date), ("a", end_date)],
    )
    not_null_flags = [
        row.expected_consultations is not None
        for row in forecast_consultations(visits, end_date).collect()
    ]
    assert not_null_flags == [has_values] * 90


@pytest.mark.parametrize(
    "name",
    [
        "note_code_classifier",
        "member_claim_risk",
        "member_segments",
        "consultation_forecast",
    ],
)
def test_empty_input_returns_empty_result(spark, empty, name):
    assert getattr(queries, name)(spark, empty).isEmpty()
