"""Impute missing clinician quality scores."""

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import to_integer
from claimloom.models.holdout import assign_split
from claimloom.models.vocabulary import build_count_vectorizer
from claimloom.scratch import materialize

LOWEST_SCORE, HIGHEST_SCORE = 0.0, 100.0


def impute_quality_scores(
    directory: DataFrame, quality: DataFrame, prior_weight: float = 5.0
) -> DataFrame:
    """Return each clinician in the directory with their ``split``, actual score and ``predicted_score``.

    Fits a ridge regression on one-hot encoded specialty, state, graduation period and practice size,
    treating missing values as their own category. Each coefficient is shrunk towards zero as if
    ``prior_weight`` average clinicians were added to its category. Predictions are null only if the
    training set is empty.
    """
    with_scores = _build_clinician_features(directory).join(quality, "npi", "left")
    clinicians = materialize(
        with_scores.withColumn(
            "split", assign_split(F.col("final_mips_score"), "unscored")
        )
    )
    passthrough_cols = ["npi", "split", "final_mips_score"]

    training = clinicians.where(F.col("split") == "train")
    n_rows, mean, stddev = training.agg(
        F.count("*"), F.avg("final_mips_score"), F.stddev_pop("final_mips_score")
    ).first()
    if stddev:
        vectorizer = build_count_vectorizer(training, "traits")
        # Spark applies regParam relative to the mean loss and divides it by the label standard deviation.
        reg_param = prior_weight * stddev / n_rows
        ridge = LinearRegression(
            labelCol="final_mips_score", regParam=reg_param, standardization=False
        )
        predictions = (
            Pipeline(stages=[vectorizer, ridge]).fit(training).transform(clinicians)
        )
    else:
        predictions = clinicians.withColumn("prediction", F.lit(mean).cast("double"))

    raw_score = F.col("prediction")
    clipped = F.when(raw_score < LOWEST_SCORE, LOWEST_SCORE).when(
        raw_score > HIGHEST_SCORE, HIGHEST_SCORE
    )
    return predictions.select(
        *passthrough_cols,
        clipped.otherwise(F.round(raw_score, 2)).alias("predicted_score")
    )


def _build_clinician_features(directory: DataFrame) -> DataFrame:
    """Build each clinician's ``traits`` tokens, such as ``state=XA``, with 5-year graduation bins and log2 size bins."""
    features = {
        "specialty": F.max("primary_specialty"),
        "state": F.min("state"),
        "graduated": F.floor(F.max(to_integer("graduation_year", "int")) / 5),
        "practice_size": F.floor(
            F.log2(F.max(to_integer("number_of_group_practice_members", "int")))
        ),
    }
    tokens = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return (
        directory.where(F.col("npi").isNotNull())
        .groupBy("npi")
        .agg(F.array(*tokens).alias("traits"))
    )
