"""Predict a clinician's specialty from the codes they bill."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.models.holdout import assign_split
from claimloom.models.vocabulary import build_count_vectorizer
from claimloom.plans.cleaning import get_billed_services, get_clinician_specialties
from claimloom.scratch import materialize


def predict_specialty(
    directory: DataFrame, utilization: DataFrame, smoothing: float = 0.05
) -> DataFrame:
    """Return each billing clinician with their ``split``, listed specialty and ``predicted_specialty``.

    The model is naive Bayes over the set of billed codes. It trains in a single aggregation and
    ignores volumes, so one very large count cannot dominate the prediction. Predictions are null only
    if the training set is empty.
    """
    services = get_billed_services(utilization).select("npi", "hcpcs_code").dropna()
    codes_by_clinician = services.groupBy("npi").agg(
        F.collect_list("hcpcs_code").alias("codes")
    )
    labelled = codes_by_clinician.join(
        get_clinician_specialties(directory), "npi", "left"
    )
    clinicians = materialize(
        labelled.withColumn(
            "split", assign_split(F.col("primary_specialty"), "unlabelled")
        )
    )
    passthrough_cols = ["npi", "split", "primary_specialty"]

    training = clinicians.where(F.col("split") == "train")
    if training.isEmpty():
        return clinicians.select(
            *passthrough_cols, F.lit(None).cast("string").alias("predicted_specialty")
        )
    label_indexer = StringIndexer(inputCol="primary_specialty", outputCol="label").fit(
        training
    )
    vectorizer = build_count_vectorizer(training, "codes")
    model = Pipeline(stages=[vectorizer, NaiveBayes(smoothing=smoothing)]).fit(
        label_indexer.transform(training)
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_specialty",
        labels=label_indexer.labels,
    )
    return label_decoder.transform(model.transform(clinicians)).select(
        *passthrough_cols, "predicted_specialty"
    )
