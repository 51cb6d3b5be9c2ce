"""Ignition risk: per-cell probability of a vegetation fire in the next year.

Features of a cell in year ``Y``: elevation (the cell table's, else the mean
of its raster samples), land cover (the cell table's code, else the samples'
majority), mean modelled wind speed, and its vegetation-fire detections of
year ``Y`` (count, distinct days, peak fire power).  The label is whether the
cell has a vegetation-fire detection in ``Y + 1``.  ``Y`` is the year before
the last year of the archive, so the label year is complete in the data.

A logistic regression (Spark ML, fitted with distributed L-BFGS) is trained
on a deterministic 80 % of the cells, chosen by a hash of the cell id, and
evaluated on the rest.  The fitted model is then applied to the features of
the last year to give the probability for the year after it.

All per-cell features are aggregations keyed by ``dggid``; the model is a
few dozen coefficients, so nothing but those coefficients reaches the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexflow.operators.layers import samples_to_cells
from hexflow.plans.inputs import Inputs
from hexflow.session import new_work_dir

# Share of cells, by id hash, held out from training.
HOLDOUT_PERCENT = 20

VEGETATION_FIRE = 0

NUMERIC_FEATURES = ["dem", "wind_speed", "log_fires", "fire_days", "peak_frp"]


def fire_history(located: DataFrame) -> DataFrame:
    """Per cell and year: vegetation-fire detections, distinct days, peak power.

    One pass over the detections; the result has a row per burning cell and
    year, far smaller than the detections it summarises.
    """
    fires = located.where(F.col("dggid").isNotNull() & (F.col("type") == VEGETATION_FIRE))
    return fires.groupBy("dggid", F.year("acq_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_fires"),
        F.count_distinct("acq_date").alias("fire_days"),
        F.max("frp").alias("peak_frp"),
    )


def _static_features(inputs: Inputs) -> DataFrame:
    sampled = samples_to_cells(inputs.raw("layer_samples")).select("dggid", "dem_mean", "luse_mode")
    wind = inputs.wind.groupBy("dggid").agg(F.avg("speed").alias("wind_speed"))
    return (
        inputs.cells.select("dggid", "dem", "luse")
        .join(sampled, "dggid", "left")
        .join(wind, "dggid", "left")
        .select(
            "dggid",
            F.coalesce("dem", "dem_mean").alias("dem"),
            # Land-cover codes are category indices; 0 stands for unknown.
            F.coalesce("luse", "luse_mode", F.lit(0)).cast("double").alias("luse_code"),
            "wind_speed",
        )
    )


def _year_features(static: DataFrame, history: DataFrame, year: int) -> DataFrame:
    of_year = history.where(F.col("year") == year).drop("year")
    return static.join(of_year, "dggid", "left").select(
        "dggid", "dem", "luse_code", "wind_speed",
        F.log1p(F.coalesce("n_fires", F.lit(0))).alias("log_fires"),
        F.coalesce("fire_days", F.lit(0)).cast("double").alias("fire_days"),
        F.coalesce("peak_frp", F.lit(0.0)).alias("peak_frp"),
    )


def _pipeline() -> Pipeline:
    imputed = [f"{c}_filled" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=NUMERIC_FEATURES, outputCols=imputed, strategy="mean"),
        OneHotEncoder(inputCols=["luse_code"], outputCols=["luse_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + ["luse_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           standardization=True),
    ])


def _positive_probability() -> F.Column:
    """Probability of the positive class from the model's probability vector."""
    return F.get(vector_to_array(F.col("probability")), 1)


def ignition_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: split, label, held-out or fitted probability, and next-year probability."""
    inputs = Inputs(spark, data_dir)
    work = new_work_dir(spark, "risk")
    fire_history(inputs.located).write.mode("overwrite").parquet(f"{work}/history")
    history = spark.read.parquet(f"{work}/history")
    last_year = history.agg(F.max("year")).first()[0]
    if last_year is None:
        raise ValueError("no vegetation-fire detections to learn from")
    static = _static_features(inputs)
    labels = history.where(F.col("year") == last_year).select("dggid", F.lit(1.0).alias("fired"))
    split = F.when(F.pmod(F.xxhash64("dggid"), F.lit(100)) < HOLDOUT_PERCENT, "test").otherwise("train")
    (
        _year_features(static, history, last_year - 1)
        .join(labels, "dggid", "left")
        .withColumn("label", F.coalesce("fired", F.lit(0.0)))
        .withColumn("split", split)
        .drop("fired")
        .write.mode("overwrite").parquet(f"{work}/examples")
    )
    _year_features(static, history, last_year).write.mode("overwrite").parquet(f"{work}/upcoming")
    examples = spark.read.parquet(f"{work}/examples")
    model = _pipeline().fit(examples.where(F.col("split") == "train"))
    fitted = model.transform(examples).select(
        "dggid", "split", F.col("label").cast("int").alias("fired_next_year"),
        _positive_probability().alias("probability"),
    )
    upcoming = model.transform(spark.read.parquet(f"{work}/upcoming")).select(
        "dggid", _positive_probability().alias("next_year_probability")
    )
    return fitted.join(upcoming, "dggid").select(
        "dggid", "split", "fired_next_year", "probability", "next_year_probability"
    )
