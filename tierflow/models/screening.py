"""A fraud model for stream scoring, with five features derived from the payment alone."""

from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.times import utc_hour
from tierflow.models.logistic import LogisticModel, fit_logistic
from tierflow.operators.audit_columns import LOAD_DATE
from tierflow.operators.joins import join_skewed
from tierflow.plans.feeds import TRANSACTIONS
from tierflow.plans.lakehouse import Lakehouse
from tierflow.plans.silver import clean_stream
from tierflow.storage.scratch import cut_lineage
from tierflow.storage.tables import Table
from tierflow.streaming.dedup import deduplicate_stream
from tierflow.streaming.runner import AVAILABLE_NOW, Trigger, append_stream

FEATURES = {
    "log_amount": "ln(1 + abs(amount))",
    "is_transfer": "int(kind = 'transfer')",
    "is_cash_out": "int(kind = 'cash_out')",
    "cross_border": "int(countryOrig != countryDest)",
    "at_night": f"int({utc_hour('event_date')} < 6)",
}

# L2 penalty: training minimises mean log loss plus this times the sum of squared unscaled weights.
REGULARIZATION = 0.005

_FEATURE_COLUMNS = [f"{sql} AS {name}" for name, sql in FEATURES.items()]


def train(lake: Lakehouse, payments: DataFrame, fraud_labels: DataFrame) -> None:
    """Train and save the model on labelled payments. Skipped unless both classes are present."""
    labelled = join_skewed(
        payments.filter("event_date IS NOT NULL"), fraud_labels, "id"
    )
    training_data = cut_lineage(
        labelled.selectExpr("double(fraud) AS label", *_FEATURE_COLUMNS)
    )
    (has_both_classes,) = training_data.selectExpr("min(label) < max(label)").first()
    if has_both_classes:
        estimator = LogisticRegression(
            regParam=2 * REGULARIZATION, standardization=False, tol=1e-12
        )
        fit_logistic(estimator, training_data, list(FEATURES)).save(
            lake.spark, _model_folder(lake)
        )


def load_model(lake: Lakehouse) -> LogisticModel | None:
    return LogisticModel.load(lake.spark, _model_folder(lake))


def compute_odds_ratios(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return the fraud odds ratio for a one-unit increase in each feature."""
    weights = {"intercept": model.intercept, **model.slopes} if model else {}
    ratios = [(term, exp(weight)) for term, weight in weights.items()]
    return spark.createDataFrame(ratios, "term string, odds_ratio double")


def scores_table(lake: Lakehouse) -> Table:
    return lake.table(Table, "models", "payment_scores")


def score_stream(lake: Lakehouse, trigger: Trigger = AVAILABLE_NOW) -> StreamingQuery:
    """Append a fraud score for each cleaned, deduplicated payment.

    The score is null if there is no trained model or the payment has no event time.
    """
    model = load_model(lake)
    target = scores_table(lake)
    probability_expr = model.probability() if model else "double(NULL)"
    payments = deduplicate_stream(
        clean_stream(lake, TRANSACTIONS, target, trigger).drop(LOAD_DATE)
    )
    scores = payments.selectExpr("*", *_FEATURE_COLUMNS).selectExpr(
        "id", "amount", "event_date", f"{probability_expr} AS fraud_probability"
    )
    return append_stream(scores, target, trigger)


def _model_folder(lake: Lakehouse) -> str:
    return lake.folder("models", "screening").uri
