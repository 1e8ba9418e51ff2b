"""Estimating damage amounts and flagging unusual ones.

Damage amounts are roughly log-normal and each flagged system multiplies
them, so the model is a linear regression on the logarithm of the amount,
fitted with Spark ML over the whole training table: the eight evaluation
flags, one-hot encoded vehicle category, team, company and currency, and the
workshop as a smoothed target encoding (its mean log amount shrunk toward the
overall mean), because one-hot workshops are too many and too thin and
overfit. The Huber loss keeps the hand-typed extreme amounts from pulling the
fit. Estimates are ``exp`` of the prediction, so always positive.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.sources.schemas import EVAL_FLAGS

CATEGORICAL = ["category_id", "team_id", "company_id", "currency_id"]
# Pseudo-count that shrinks a workshop's mean log amount toward the overall mean.
WORKSHOP_SHRINK = 50.0
# Requests whose id leaves this remainder modulo HOLDOUT_MOD are held out.
HOLDOUT_MOD = 5


def features(requests: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Model inputs per request: flags as 0/1 and categorical ids as text."""
    cats = vehicles.select("vehicle_id", "category_id")
    df = requests.join(cats, "vehicle_id", "left")
    return df.select(
        "request_id",
        "charge_amount",
        *[F.coalesce(F.col(f), F.lit(False)).cast("double").alias(f) for f in EVAL_FLAGS],
        "workshop_id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(f"{c}_key") for c in CATEGORICAL],
    )


def _pipeline() -> Pipeline:
    keys = [f"{c}_key" for c in CATEGORICAL]
    index = StringIndexer(
        inputCols=keys, outputCols=[f"{k}_ix" for k in keys], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    onehot = OneHotEncoder(inputCols=[f"{k}_ix" for k in keys], outputCols=[f"{k}_vec" for k in keys], handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=EVAL_FLAGS + ["workshop_level"] + [f"{k}_vec" for k in keys], outputCol="features"
    )
    regress = LinearRegression(
        featuresCol="features", labelCol="label", loss="huber", regParam=0.01, maxIter=100, standardization=True
    )
    return Pipeline(stages=[index, onehot, assemble, regress])


class AmountModel:
    """The fitted pipeline plus the workshop encoding it was trained with."""

    def __init__(self, pipeline: PipelineModel, workshops: DataFrame, overall: float):
        self.pipeline = pipeline
        self.workshops = workshops
        self.overall = overall

    def encode(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.workshops, "workshop_id", "left").withColumn(
            "workshop_level", F.coalesce(F.col("_level"), F.lit(self.overall))
        ).drop("_level")


def fit_amount_model(training: DataFrame) -> AmountModel:
    """Fit on rows with a positive amount (label: its natural logarithm)."""
    rows = training.filter(F.col("charge_amount") > 0).withColumn("label", F.log(F.col("charge_amount").cast("double")))
    overall = rows.agg(F.avg("label").alias("m")).first().m or 0.0
    workshops = (
        rows.filter(F.col("workshop_id").isNotNull())
        .groupBy("workshop_id")
        .agg(
            ((F.sum("label") + F.lit(WORKSHOP_SHRINK * overall)) / (F.count(F.lit(1)) + F.lit(WORKSHOP_SHRINK))).alias(
                "_level"
            )
        )
    )
    model = AmountModel(None, workshops, overall)
    model.pipeline = _pipeline().fit(model.encode(rows))
    return model


def estimate(model: AmountModel, rows: DataFrame) -> DataFrame:
    """Add ``estimate``: the model's amount, exp of the log prediction. Sums in another order
    differ in their last digits, so it is rounded to six places, and stays positive."""
    amount = F.greatest(F.round(F.exp("prediction"), 6), F.lit(1e-6))
    return model.pipeline.transform(model.encode(rows)).withColumn("estimate", amount)


def damage_amount_estimates(requests: DataFrame, vehicles: DataFrame) -> DataFrame:
    """(request_id, estimate) for held-out requests and requests without an
    amount, from a model trained on the remaining positive amounts."""
    feats = features(requests, vehicles)
    held = F.col("request_id") % HOLDOUT_MOD == 0
    model = fit_amount_model(feats.filter(~held))
    wanted = feats.filter(held | F.col("charge_amount").isNull())
    return estimate(model, wanted).select("request_id", "estimate")


# A residual beyond this many robust standard deviations is unusual.
ANOMALY_Z = 3.5


def charge_anomaly_flags(requests: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Requests with an amount, its expected value, and whether it is unusual.

    The expected amount comes from the model fitted on all positive amounts.
    The residual ln(amount) - ln(expected) is scaled by the median absolute
    residual (a robust spread from one approximate-percentile aggregate). Zero
    and negative amounts are always flagged for review."""
    feats = features(requests, vehicles)
    model = fit_amount_model(feats)
    scored = estimate(model, feats.filter(F.col("charge_amount").isNotNull()))
    scored = scored.withColumn(
        "residual",
        F.when(F.col("charge_amount") > 0, F.log(F.col("charge_amount").cast("double")) - F.col("prediction")),
    )
    mad = scored.agg(F.percentile_approx(F.abs(F.col("residual")), 0.5, 10000).alias("mad")).first().mad
    scale = (mad or 0.0) * 1.4826 or 1.0
    out = scored
    score = F.col("residual") / F.lit(scale)
    reason = (
        F.when(F.col("charge_amount") <= 0, "non_positive")
        .when(score > ANOMALY_Z, "high")
        .when(score < -ANOMALY_Z, "low")
    )
    return out.select(
        "request_id",
        "charge_amount",
        F.round("estimate", 2).alias("expected"),
        F.round(score, 3).alias("score"),
        reason.isNotNull().alias("flagged"),
        reason.alias("reason"),
    )
