"""Queries that fit each model to a recording's bronze data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tierflow.models import screening
from tierflow.models.anomalies import compute_anomaly_scores
from tierflow.models.forecast import forecast_week
from tierflow.models.segments import segment_customers
from tierflow.operators.cleaning import FIRST_DAY
from tierflow.plans.bronze import load_bronze
from tierflow.plans.feeds import TRANSACTIONS
from tierflow.plans.replay import Replay
from tierflow.plans.tiers import Tiers
from tierflow.storage.scratch import materialise


def fraud_logistic_model(spark: SparkSession, recording: str) -> DataFrame:
    """Train the screening model, reload it from storage and return its odds ratios."""
    lake = _replay_with_screening_model(spark, recording).lake
    return screening.compute_odds_ratios(spark, screening.load_model(lake))


def stream_fraud_scoring(spark: SparkSession, recording: str) -> DataFrame:
    """Score newly ingested payments with the screening model, running once per delivery."""
    replay = _replay_with_screening_model(spark, recording)
    fixed_schema_feed = replace(TRANSACTIONS, evolve=False)
    for load_date in replay.deliveries(TRANSACTIONS):
        load_bronze(replay.lake, fixed_schema_feed, replay.source, load_date)
        screening.score_stream(replay.lake)
    return screening.scores_table(replay.lake).read()


def customer_segments(spark: SparkSession, recording: str) -> DataFrame:
    """Cluster customers into five segments by payment count, amount and cross-border share."""
    return segment_customers(Tiers.recorded(spark, recording).payments)


def payment_anomaly_scores(spark: SparkSession, recording: str) -> DataFrame:
    """Score how anomalous each payment's amount and balance are for its kind."""
    return compute_anomaly_scores(Tiers.recorded(spark, recording).payments)


def daily_volume_forecast(spark: SparkSession, recording: str) -> DataFrame:
    """Forecast next week's daily payment counts for each origin country."""
    return forecast_week(Tiers.recorded(spark, recording).payments)


def _replay_with_screening_model(spark: SparkSession, recording: str) -> Replay:
    replay = Replay(spark, recording)
    screening.train(replay.lake, replay.tiers.payments, replay.tiers.verdicts)
    return replay
