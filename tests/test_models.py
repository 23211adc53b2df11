"""Tests for the models and record linkage, evaluated on held-out data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.models.peer_groups import cluster_practice_mix
from claimloom.models.scores import impute_quality_scores
from claimloom.models.specialty import predict_specialty
from claimloom.models.vocabulary import build_count_vectorizer
from claimloom.plans.linkage import RECORD_COLUMNS, link_unidentified_records
from claimloom.queries.cleaning_sql import BILLED_SERVICES
from claimloom.queries.inputs import InputTables
from tests.compare import to_multiset, connect_duckdb
from tests.made_up import SOURCE_SCHEMAS, table

UTILIZATION_SCHEMA = "npi, hcpcs_code, number_of_services double"


@pytest.fixture
def sample(spark, sample_dir) -> InputTables:
    return InputTables(spark, sample_dir)


def override_for_test_clinicians(df, column, value):
    return df.withColumn(
        column, F.when(F.col("npi").rlike("[01]$"), value).otherwise(F.col(column))
    )


def test_predicts_specialty_without_label_leakage(sample):
    predictions_df = predict_specialty(sample.directory, sample.utilization)
    test_pdf = predictions_df.where("split = 'test'").toPandas()
    assert len(test_pdf) > 400
    assert (test_pdf.predicted_specialty == test_pdf.primary_specialty).mean() > 0.75

    relabelled_df = override_for_test_clinicians(
        sample.directory, "primary_specialty", "ANOTHER"
    )
    rerun_df = predict_specialty(relabelled_df, sample.utilization)
    assert to_multiset(rerun_df.select("npi", "predicted_specialty")) == to_multiset(
        predictions_df.select("npi", "predicted_specialty")
    )


@pytest.mark.parametrize("labelled, prediction", [("12", ""), ("11", None)])
def test_specialty_prediction_with_one_or_zero_training_rows(
    spark, labelled, prediction
):
    utilization_df = table(
        spark,
        UTILIZATION_SCHEMA,
        [(labelled, "a", 1.0), ("13", "new", 2.0), ("14", "a", 0.0), (None, "a", 1.0)],
    )
    predictions_df = predict_specialty(
        table(spark, "npi, primary_specialty", [(labelled, "")]), utilization_df
    )
    assert to_multiset(
        predictions_df.select("npi", "predicted_specialty")
    ) == to_multiset([(labelled, prediction), ("13", prediction)])


def test_imputed_scores_beat_mean_baseline_without_label_leakage(sample):
    predictions_df = impute_quality_scores(sample.directory, sample.quality)
    predictions_pdf = predictions_df.toPandas()
    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert predictions_pdf.predicted_score.between(0, 100).all()
    baseline_error = np.linalg.norm(
        test_pdf.final_mips_score - train_pdf.final_mips_score.mean()
    )
    assert (
        np.linalg.norm(test_pdf.final_mips_score - test_pdf.predicted_score)
        < 0.8 * baseline_error
    )

    rescored_df = override_for_test_clinicians(sample.quality, "final_mips_score", 1.0)
    rerun_df = impute_quality_scores(sample.directory, rescored_df)
    assert to_multiset(rerun_df.select("npi", "predicted_score")) == to_multiset(
        predictions_df.select("npi", "predicted_score")
    )


@pytest.mark.parametrize(
    "scores, prediction",
    [
        ([("12", 250.0)], 100.0),
        ([("12", 40.0), ("13", 60.0)], 50.0),
        ([("11", 50.0)], None),
    ],
)
def test_score_imputation_with_all_null_features(spark, scores, prediction):
    directory_df = table(
        spark,
        SOURCE_SCHEMAS["providers_raw"],
        [{"npi": npi} for npi in ("11", "12", "13", None)],
    )
    predictions_df = impute_quality_scores(
        directory_df, table(spark, "npi, final_mips_score double", scores)
    )
    assert to_multiset(predictions_df.select("predicted_score")) == {(prediction,): 3}


def test_peer_groups_have_lower_inertia_than_single_cluster(sample, sample_dir):
    volume_sql = f"""
        SELECT practice, hcpcs_code, sum(volume)::DOUBLE AS volume
        FROM (SELECT DISTINCT group_practice_pac_id AS practice, npi FROM providers_raw) JOIN ({BILLED_SERVICES})
        USING (npi) WHERE practice IS NOT NULL AND hcpcs_code IS NOT NULL GROUP BY ALL
    """
    volume_matrix = (
        connect_duckdb(sample_dir)
        .sql(volume_sql)
        .df()
        .pivot(index="practice", columns="hcpcs_code")
        .fillna(0)
    )
    clusters_pdf = cluster_practice_mix(sample.directory, sample.utilization).toPandas()
    clusters_pdf = clusters_pdf.set_index("group_practice_pac_id").sort_index()
    assert list(clusters_pdf.index) == list(volume_matrix.index)
    assert list(clusters_pdf.total_volume) == list(volume_matrix.sum(axis=1))
    assert set(clusters_pdf.cluster_id) == set(range(8))

    mixes = volume_matrix.div(volume_matrix.sum(axis=1), axis=0).to_numpy()
    cluster_ids = clusters_pdf.cluster_id.to_numpy()
    centroids = np.stack(
        [mixes[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    np.testing.assert_allclose(
        clusters_pdf.squared_distance,
        ((mixes - centroids[cluster_ids]) ** 2).sum(axis=1),
        atol=1e-12,
    )
    assert (
        clusters_pdf.squared_distance.sum()
        < 0.9 * ((mixes - mixes.mean(axis=0)) ** 2).sum()
    )


def test_practices_with_identical_mix_form_single_cluster(spark):
    directory_df = table(
        spark,
        "group_practice_pac_id, npi",
        [("p", "1"), ("p", "1"), ("q", "1"), ("idle", "2")],
    )
    clusters_df = cluster_practice_mix(
        directory_df, table(spark, UTILIZATION_SCHEMA, [("1", "", 2.5)])
    )
    assert to_multiset(clusters_df) == to_multiset([("p", 3, 0, 0.0), ("q", 3, 0, 0.0)])


def test_linkage_recovers_masked_npis_with_few_false_matches(spark, sample):
    rng = random.Random(4)
    identified_df = (
        sample.directory.where("npi RLIKE '^[0-9]{10}$'")
        .select(*RECORD_COLUMNS)
        .distinct()
    )
    records = [row.asDict() for row in identified_df.orderBy(*RECORD_COLUMNS).collect()]
    ground_truth = {}
    # Inject synthetic typos, missing values and masked NPIs.
    for i, record in enumerate(rng.sample(records, 800)):
        ground_truth[f"hidden {i}"], record["npi"] = record["npi"], f"hidden {i}"
        column = rng.choice(["last_name", "first_name"])
        position = rng.randrange(len(record[column] or " "))
        record[column] = (
            (record[column] or "")[:position]
            + "X"
            + (record[column] or "")[position + 1 :].lower()
        )
        record[rng.choice(RECORD_COLUMNS[3:])] = None
    remaining_npis = {record["npi"] for record in records}

    links = dict(
        link_unidentified_records(table(spark, RECORD_COLUMNS, records))
        .select("npi", "linked_npi")
        .collect()
    )
    assert links.keys() == ground_truth.keys()
    outcomes = Counter(
        links[masked_npi] == npi
        for masked_npi, npi in ground_truth.items()
        if links[masked_npi]
    )
    assert outcomes[True] >= 0.95 * sum(
        npi in remaining_npis for npi in ground_truth.values()
    )
    assert outcomes[False] <= 0.01 * outcomes[True]


def test_linkage_marks_tied_same_name_candidates_ambiguous(spark):
    person = {
        "last_name": "ORLIN",
        "first_name": "TAVI",
        "graduation_year": "1990",
        "medical_school_name": "NORTH",
    }
    practice_fields = {"group_practice_pac_id": "7"}
    address_fields = {"line_1_street_address": "1 A ST", "zip_code": "00417"}
    records = [
        {**person, **practice_fields, "npi": "1000000001"},
        {**person, **address_fields, "npi": "1000000002"},
        {**person, **practice_fields, "npi": "by practice"},
        {**person, **practice_fields, **address_fields, "npi": "either"},
        {**person, "npi": " 1000000002A"},
        {},
        {},
    ]
    result_df = link_unidentified_records(table(spark, RECORD_COLUMNS, records)).select(
        "npi", "n_rows", "linked_npi", "status"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("by practice", 1, "1000000001", "linked"),
            ("either", 1, None, "ambiguous"),
            (" 1000000002A", 1, "1000000002", "linked"),
            (None, 2, None, "no_match"),
        ]
    )


BASE_RECORD = {
    "last_name": "ORLIN",
    "first_name": "TAVI",
    "middle_name": "ANN",
    "medical_school_name": "NORTH",
}
GRADUATE_RECORD = {
    **BASE_RECORD,
    "graduation_year": "1990",
    "primary_specialty": "EYES",
}
PRACTICE_RECORD = {**GRADUATE_RECORD, "group_practice_pac_id": "7"}
SAME_NAME_RECORD = {
    **BASE_RECORD,
    "middle_name": "BO",
    "medical_school_name": "ELSEWHERE",
    "graduation_year": "1970",
}


@pytest.mark.parametrize(
    "record, listed, status",
    [
        (
            PRACTICE_RECORD,
            [
                GRADUATE_RECORD,
                GRADUATE_RECORD,
                {**PRACTICE_RECORD, "graduation_year": "2015"},
            ],
            "ambiguous",
        ),
        (BASE_RECORD, [GRADUATE_RECORD, SAME_NAME_RECORD], "linked"),
        (BASE_RECORD, [GRADUATE_RECORD, *[SAME_NAME_RECORD] * 3000], "linked"),
        (GRADUATE_RECORD, [GRADUATE_RECORD, GRADUATE_RECORD], "ambiguous"),
        (
            GRADUATE_RECORD,
            [GRADUATE_RECORD, {**GRADUATE_RECORD, "middle_name": "ALICE"}],
            "linked",
        ),
        (
            GRADUATE_RECORD,
            [GRADUATE_RECORD, {**GRADUATE_RECORD, "middle_name": "A."}],
            "ambiguous",
        ),
    ],
)
def test_linkage_scores_every_candidate_sharing_a_blocking_key(
    spark, record, listed, status
):
    records = [
        record,
        *(
            {**candidate, "npi": str(1000000000 + i)}
            for i, candidate in enumerate(listed)
        ),
    ]
    result_df = link_unidentified_records(table(spark, RECORD_COLUMNS, records)).select(
        "status", "linked_npi"
    )
    assert to_multiset(result_df) == to_multiset(
        [(status, "1000000000" if status == "linked" else None)]
    )


def test_count_vectorizer_does_not_truncate_vocabulary(spark):
    df = spark.range(70_000).select(F.array(F.col("id").cast("string")).alias("codes"))
    assert (
        build_count_vectorizer(df, "codes").fit(df).transform(df).first().features.size
        == 70_000
    )
