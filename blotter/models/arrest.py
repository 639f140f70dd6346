"""Chance of arrest per incident, learned from recognised arrest flags.

Features are the offence (code and the lookup's primary type), location,
police district, hour bin and month bin, each category hashed into a
sparse vector: no vocabulary is gathered on the driver, however many
distinct locations the data holds. The model is a logistic regression
trained by MLlib's distributed optimiser. Rows whose
arrest flag is not a recognised spelling are scored but not trained on.
The split is by a hash of the incident, so revisions of one incident stay on one side,
and it is stable across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions import hour_bin, month_bin
from blotter.functions.predicates import arrest_flag
from blotter.operators.enrich import enrich
from blotter.sources import Tables

CATEGORICAL = ["iucr", "code_primary_type", "location", "district_id", "hour_bin", "month_bin"]
HOLDOUT_SHARE = 0.2
# Training that has not settled by then is an error, not a result.
MOST_ITERATIONS = 1_000
HASH_FEATURES = 1 << 18


def arrest_label(col: str = "arrest"):
    """Training label: 1.0 for a yes spelling, 0.0 for a no, else NULL."""
    return arrest_flag(col).cast("double")


def features_frame(enriched: DataFrame) -> DataFrame:
    holdout = (F.abs(F.xxhash64(F.coalesce("incident_id", -F.col("row_no")))) % 1000) < int(HOLDOUT_SHARE * 1000)
    frame = enriched.select(
        "row_no", "incident_id", "iucr", "code_primary_type", "location", "district_id",
        hour_bin().alias("hour_bin"), month_bin().cast("string").alias("month_bin"),
        arrest_label().alias("label"), holdout.alias("holdout"),
    )
    # Missing and empty values form one explicit category.
    return frame.select(*[F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("(none)")).alias(c)
                          if c in CATEGORICAL else F.col(c) for c in frame.columns])


def pipeline() -> Pipeline:
    hashed = FeatureHasher(inputCols=CATEGORICAL, categoricalCols=CATEGORICAL, outputCol="features",
                           numFeatures=HASH_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MOST_ITERATIONS, regParam=0.01)
    return Pipeline(stages=[hashed, lr])


def train_and_score(frame: DataFrame) -> tuple[DataFrame, float]:
    """(scored rows, held-out area under ROC)."""
    train = frame.where(F.col("label").isNotNull() & ~F.col("holdout"))
    model = pipeline().fit(train)
    if model.stages[-1].summary.totalIterations >= MOST_ITERATIONS:
        raise RuntimeError("the arrest model did not settle")
    scored = model.transform(frame)
    test = scored.where(F.col("label").isNotNull() & F.col("holdout"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
    out = scored.select("row_no", "incident_id", "label", "holdout",
                        vector_to_array("probability")[1].alias("arrest_probability"))
    return out, auc


def arrest_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest probability for every enriched incident row, with the held-out
    AUC as a column."""
    t = Tables(spark, data_dir)
    enriched = enrich(t.incidents(), t.offence_codes(), t.districts())
    scored, auc = train_and_score(features_frame(enriched))
    return scored.withColumn("holdout_auc", F.lit(auc))
