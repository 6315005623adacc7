"""Ridge regression model that predicts slippage from a trade's venue, strategy, size and spread."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    log1p,
    trim,
    upper,
)

from fillgauge.functions.numbers import clip, finite_or_null
from fillgauge.functions.trading import spread_bps
from fillgauge.models.holdout import (
    BacktestResult,
    report,
    save_model,
    saved_model_path,
    split_by_date,
)
from fillgauge.operators.joins import lookup_join, union_by_name
from fillgauge.plans.scoring import CLIPPED_RANGE, clip_scores
from fillgauge.plans.trades import TRADE_IDENTITY
from fillgauge.scratch import materialize

_CATEGORICAL_FEATURES = ["venue_code", "strategy_code"]
_NUMERIC_FEATURES = ["log_size", "log_spread", "tightness"]
_SLIPPAGE_AT_MID = 0.5


def build_examples(trades: DataFrame, parent_orders: DataFrame) -> DataFrame:
    """Build features and the ``actual`` label (clipped slippage) from scored trades. No feature uses the fill price."""

    def format_category(name: str) -> Column:
        return concat_ws("=", lit(name), upper(trim(name)))

    spread = greatest(finite_or_null(spread_bps()), lit(0.0))
    return lookup_join(
        clip_scores(trades), parent_orders.select("order_id", "strategy"), ["order_id"]
    ).select(
        *TRADE_IDENTITY,
        col("slippage").alias("actual"),
        format_category("venue").alias("venue_code"),
        format_category("strategy").alias("strategy_code"),
        log1p(coalesce(F.abs("quantity"), lit(0))).alias("log_size"),
        log1p(spread).alias("log_spread"),
        (1 / (1 + spread)).alias("tightness"),
    )


def train(train_df: DataFrame, folder: str, reg_param: float = 0.001) -> None:
    """Fit the model in one pass over the output of :func:`build_examples` and save it.

    A synthetic trade at the mid price acts as a prior, so the model can be fitted even on an empty training set.
    """
    spark = train_df.sparkSession
    prior = {
        "actual": _SLIPPAGE_AT_MID,
        **dict.fromkeys(_CATEGORICAL_FEATURES, "prior"),
        **dict.fromkeys(_NUMERIC_FEATURES, 0.0),
    }
    index_columns, one_hot_columns = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_FEATURES,
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
        VectorAssembler(
            inputCols=[*one_hot_columns, *_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(labelCol="actual", regParam=reg_param),
    ]
    prior_row = spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in prior.items()]
    )
    save_model(
        spark,
        Pipeline(stages=stages).fit(union_by_name(train_df.select(*prior), prior_row)),
        folder,
    )


def predict(examples: DataFrame, folder: str) -> DataFrame:
    """Predict slippage for :func:`build_examples` output using the saved model. Unseen categories have no effect."""
    model = PipelineModel.load(saved_model_path(folder))
    predicted = clip("prediction", *CLIPPED_RANGE).alias("predicted")
    return model.transform(examples).select(*TRADE_IDENTITY, "actual", predicted)


def backtest(
    trades: DataFrame, parent_orders: DataFrame, holdout_start: date, folder: str
) -> BacktestResult:
    """Train and save the model, then compare its holdout MSE with a baseline that predicts the training mean."""
    examples = materialize(build_examples(trades, parent_orders), "examples")
    train_df, holdout_df = split_by_date(examples, "tradetime", holdout_start)
    train(train_df, folder)
    predictions = predict(holdout_df, folder)
    metrics = predictions.withColumn(
        "baseline", train_df.agg(avg("actual")).scalar()
    ).agg(
        count("*").alias("num_held_out"),
        avg((col("actual") - col("predicted")) ** 2).alias("mean_squared_error"),
        avg((col("actual") - col("baseline")) ** 2).alias(
            "baseline_mean_squared_error"
        ),
    )
    return report(predictions, metrics.first().asDict(), folder)
