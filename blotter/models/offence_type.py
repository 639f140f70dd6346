"""Offence primary type predicted from the free-text description and location.

Text is tokenised, hashed into term frequencies and weighted by IDF; a
multinomial logistic regression learns the lookup's primary type (the
offence code's own type when the code matched, else the type written on
the record). Rows with the same words and type are learned from as one row
that weighs as much as all of them. Trained and evaluated on a stable hash split of incidents.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.operators.enrich import attach_codes
from blotter.sources import Tables

HASH_FEATURES = 1 << 14
BETWEEN_WORDS = "[^A-Za-z0-9]+"
PENALTY = 0.001
HOLDOUT_SHARE = 0.2
# Training that has not settled by then is an error, not a result.
MOST_ITERATIONS = 1_000


def text_frame(coded: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("description", F.lit("")), F.coalesce("location", F.lit("")))
    target = F.coalesce("code_primary_type", "primary_type")
    holdout = (F.abs(F.xxhash64(F.coalesce("incident_id", -F.col("row_no")))) % 1000) < int(HOLDOUT_SHARE * 1000)
    return coded.select("row_no", text.alias("text"), target.alias("primary_type"), holdout.alias("holdout"))


def weighted_rows(train: DataFrame) -> DataFrame:
    """One row per type and words, whatever their order, weighing as many rows as have them.

    The fit passes over these hundreds of times, so all cores get some."""
    words = F.array_join(F.sort_array(F.split(F.lower("text"), BETWEEN_WORDS)), " ")
    rows = train.groupBy("primary_type", words.alias("text")).agg(F.count("*").cast("double").alias("weight"))
    return rows.repartition(train.sparkSession.sparkContext.defaultParallelism)


def fit(train: DataFrame) -> PipelineModel:
    """Learn `primary_type` from `text`.

    Hashed features that are the same in all rows would get the weight 0, so the
    regression does without them. It also does without a class for unknown types:
    with no row in it, the solver starts the further off the more rows there are.
    Rows to predict may have such types."""
    features = Pipeline(stages=[
        StringIndexer(inputCol="primary_type", outputCol="label"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=BETWEEN_WORDS),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
        IDF(inputCol="tf", outputCol="tf_idf"),
    ]).fit(train)
    rows = weighted_rows(train).persist()
    n, squares = rows.agg(F.sum("weight"), F.sum(F.col("weight") ** 2)).first()
    # The penalty goes by the features' variance, which weighted rows overstate by this much.
    penalty = PENALTY * (n - squares / n) / (n - 1) if squares < n * n else PENALTY
    regression = Pipeline(stages=[
        VarianceThresholdSelector(featuresCol="tf_idf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=MOST_ITERATIONS, regParam=penalty),
    ]).fit(features.transform(rows))
    rows.unpersist()
    if regression.stages[-1].summary.totalIterations >= MOST_ITERATIONS:
        raise RuntimeError("the offence type model did not settle")
    features.stages[0].setHandleInvalid("keep")
    return PipelineModel([*features.stages, *regression.stages])


def train_and_predict(frame: DataFrame) -> tuple[DataFrame, float]:
    labelled = frame.where(F.col("primary_type").isNotNull())
    model = fit(labelled.where(~F.col("holdout")))
    labels = model.stages[0].labels
    scored = model.transform(frame)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(scored)
    test = scored.where(F.col("holdout") & F.col("primary_type").isNotNull())
    accuracy = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                 metricName="accuracy").evaluate(test)
    return scored.select("row_no", "primary_type", "predicted_type", "holdout"), accuracy


def offence_type_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted primary type for every incident, with held-out accuracy."""
    t = Tables(spark, data_dir)
    coded = attach_codes(t.incidents(), t.offence_codes())
    scored, accuracy = train_and_predict(text_frame(coded))
    return scored.withColumn("holdout_accuracy", F.lit(accuracy))
