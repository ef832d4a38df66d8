"""Estimating unknown ages from playing profile, division and position.

A random-forest regression (Spark ML) is trained on stat lines whose age is
known and applied to the lines whose age is unknown.  Training and scoring
are distributed Spark ML stages; a held-out share of the known lines
measures the model against always predicting the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutspark.session import checkpoint_root

NUMERIC_FEATURES = ("games", "mins", "goals", "starts", "sub_apps", "yellows", "team_time_pct", "mins_per_goal")
CATEGORICAL_FEATURES = ("division", "field_position")
HOLDOUT_FRACTION = 0.2
SEED = 7


def _pipeline(num_trees: int, max_depth: int) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vector" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *[f"{c}_vector" for c in CATEGORICAL_FEATURES]],
        outputCol="features",
        handleInvalid="keep",
    )
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="age_label", predictionCol="predicted_age",
        numTrees=num_trees, maxDepth=max_depth, seed=SEED,
    )
    return Pipeline(stages=[*indexers, encoder, assembler, forest])


def _prepared(lines: DataFrame) -> DataFrame:
    return lines.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES})


def fit_age_model(lines: DataFrame, num_trees: int = 20, max_depth: int = 6) -> tuple[PipelineModel, dict[str, float]]:
    """Fit on most known ages, holding out a share to measure the error.

    Returns the model with the held-out mean absolute error of the model
    and of the mean-age baseline.
    """
    checkpoint_root(lines.sparkSession)
    known = _prepared(lines.where(F.col("age").isNotNull())).withColumn("age_label", F.col("age").cast("double"))
    known = known.checkpoint(eager=True)
    train, holdout = known.randomSplit([1 - HOLDOUT_FRACTION, HOLDOUT_FRACTION], seed=SEED)
    trial = _pipeline(num_trees, max_depth).fit(train)
    mean_age = train.agg(F.avg("age_label")).first()[0]
    scored = trial.transform(holdout)
    metrics = scored.agg(
        F.avg(F.abs(F.col("predicted_age") - F.col("age_label"))).alias("model_mae"),
        F.avg(F.abs(F.lit(mean_age) - F.col("age_label"))).alias("baseline_mae"),
    ).first()
    return trial, {"model_mae": float(metrics["model_mae"] or 0.0), "baseline_mae": float(metrics["baseline_mae"] or 0.0)}


def impute_ages(lines: DataFrame, num_trees: int = 20, max_depth: int = 6) -> DataFrame:
    """Lines with unknown age and their estimated age, with the model's
    held-out error beside the baseline's."""
    model, metrics = fit_age_model(lines, num_trees, max_depth)
    unknown = _prepared(lines.where(F.col("age").isNull()))
    return model.transform(unknown).select(
        "row_id", "player", "club", "division", "field_position",
        F.col("predicted_age").alias("estimated_age"),
        F.lit(metrics["model_mae"]).alias("model_mae"),
        F.lit(metrics["baseline_mae"]).alias("baseline_mae"),
    )
