"""Logistic regression that predicts the direction of the next mid-price move from book imbalance and the last move."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lag,
    lead,
    lit,
    signum,
    struct,
    when,
)

from fillgauge.functions.times import SECOND
from fillgauge.functions.trading import mid_price
from fillgauge.models.holdout import (
    BacktestResult,
    report,
    save_model,
    saved_model_path,
    split_by_date,
)
from fillgauge.operators.joins import union_by_name
from fillgauge.operators.nearby import apply_sliced_window, with_time_slice
from fillgauge.plans.quotes import filter_valid_quotes
from fillgauge.scratch import materialize

_QUOTE_KEY = ["listing_id", "event_timestamp"]
_FEATURES = ["imbalance", "previous_imbalance", "last_move"]

# Smaller mid-price changes are floating-point noise.
_MIN_MID_CHANGE = 1e-9


def _drop_ambiguous_quotes(marketdata: DataFrame) -> DataFrame:
    """Deduplicate valid quotes by listing and timestamp, dropping conflicting quotes because their order is unknown."""
    quote = struct(
        "best_bid", "best_ask", "best_bid_size", "best_ask_size", "primary_mic"
    )
    grouped = filter_valid_quotes(marketdata).groupBy("event_timestamp", "listing_id")
    unambiguous = grouped.agg(
        F.min(quote).alias("quote"), F.max(quote).alias("other")
    ).filter("quote = other")
    bid_size, ask_size = (
        greatest(f"quote.best_{side}_size", lit(0.0)) for side in ("bid", "ask")
    )
    imbalance = when(
        (bid_size > 0) & (ask_size > 0), (bid_size - ask_size) / (bid_size + ask_size)
    ).otherwise(0.0)
    mid = mid_price("quote.best_bid", "quote.best_ask")
    return unambiguous.select(
        *_QUOTE_KEY, mid.alias("mid"), imbalance.alias("imbalance")
    )


def build_examples(marketdata: DataFrame) -> DataFrame:
    """Build features and the ``went_up`` label for quotes whose mid changes within a second. Features have no lookahead."""

    def lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "move_before": col("mid") - lag("mid").over(window),
            "previous_imbalance": lag("imbalance", default=0.0).over(window),
            "move_after": lead("mid").over(window) - col("mid"),
            "next_time": lead("event_timestamp").over(window),
        }

    quotes = with_time_slice(_drop_ambiguous_quotes(marketdata), "event_timestamp")
    has_label = (col("next_time") <= col("event_timestamp") + lit(SECOND)) & (
        F.abs("move_after") > _MIN_MID_CHANGE
    )
    return (
        apply_sliced_window(
            quotes,
            ["listing_id"],
            ["event_timestamp"],
            lag_lead_columns,
            before=1,
            after=1,
        )
        .filter(has_label)
        .withColumn(
            "last_move",
            when(
                F.abs("move_before") > _MIN_MID_CHANGE, signum("move_before")
            ).otherwise(0.0),
        )
        .select(*_QUOTE_KEY, (col("move_after") > 0).alias("went_up"), *_FEATURES)
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*_FEATURES)))


def train(training: DataFrame, model_dir: str, reg_param: float = 0.001) -> None:
    """Fit the model on the output of :func:`build_examples` and save it.

    One all-zero example per class acts as a prior, so a model can be fitted even with no training data.
    """
    spark = training.sparkSession
    prior = (
        spark.range(2, numPartitions=1)
        .toDF("label")
        .withColumns(dict.fromkeys(_FEATURES, lit(0.0)))
    )
    labelled = union_by_name(
        training.select(col("went_up").cast("double").alias("label"), *_FEATURES), prior
    )
    save_model(
        spark,
        LogisticRegression(regParam=reg_param).fit(_with_feature_vector(labelled)),
        model_dir,
    )


def predict(examples: DataFrame, model_dir: str) -> DataFrame:
    """Predict ``up_probability`` for the output of :func:`build_examples` using the model saved in ``model_dir``."""
    model = LogisticRegressionModel.load(saved_model_path(model_dir))
    up_probability = vector_to_array(col("probability"))[1]
    return model.transform(_with_feature_vector(examples)).select(
        *_QUOTE_KEY, "went_up", up_probability.alias("up_probability")
    )


def backtest(
    marketdata: DataFrame, held_out_from: date, model_dir: str
) -> BacktestResult:
    """Train and save the model, then evaluate ROC AUC on held-out quotes against a random baseline of 0.5."""
    training, held_out = split_by_date(
        materialize(build_examples(marketdata), "examples"),
        "event_timestamp",
        held_out_from,
    )
    train(training, model_dir)
    predictions = predict(held_out, model_dir)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="up_probability")
    num_held_out = held_out.count()
    auc = (
        evaluator.evaluate(
            predictions.withColumn("label", col("went_up").cast("double"))
        )
        if num_held_out
        else None
    )
    return report(
        predictions,
        {
            "num_held_out": num_held_out,
            "area_under_roc": auc,
            "baseline_area_under_roc": 0.5,
        },
        model_dir,
    )
