"""Customer analytics for loyalty card holders, derived from bronze invoices."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.invoices import has_card, total
from tillflow.functions.times import DAY_MICROS, utc_date
from tillflow.operators.graphs import connected_components
from tillflow.operators.sequences import collapse_runs, slice_hot_keys
from tillflow.storage.scratch import materialize

CARD = "CustomerCardNo"
POSTAL_FIELDS = ("AddressLine", "City", "State", "PinCode")


def build_address_history(invoices: DataFrame) -> DataFrame:
    """Return each card's delivery addresses and their validity periods, sequenced by event time."""
    order_by = ["CreatedTime", "row_id"]
    deliveries = (
        invoices.filter(has_card())
        .selectExpr(
            CARD, *order_by, *(f"DeliveryAddress.{name}" for name in POSTAL_FIELDS)
        )
        .filter("CreatedTime IS NOT NULL AND AddressLine IS NOT NULL")
    )
    periods = collapse_runs(
        slice_hot_keys(deliveries, [CARD], order_by), [CARD], order_by, POSTAL_FIELDS
    )
    return periods.withColumnsRenamed({"run_no": "period_no", "run_rows": "invoices"})


def assign_households(invoices: DataFrame) -> DataFrame:
    """Group cards into households using connected components over shared contact numbers.

    Empty and all-zero contact numbers are ignored. Cards sharing a contact number are linked to the
    lowest card number among them, not pairwise, so a widely shared number adds one edge per card.
    """
    card_contacts = materialize(
        invoices.filter(has_card())
        .select(CARD, "DeliveryAddress.ContactNumber")
        .distinct()
    )
    valid_contacts = card_contacts.filter("ContactNumber RLIKE '[^0]'")
    min_cards = valid_contacts.groupBy("ContactNumber").agg(F.min(CARD).alias("b"))
    edges = valid_contacts.join(min_cards, "ContactNumber").selectExpr(
        f"{CARD} AS a", "b"
    )
    components = connected_components(edges).toDF(CARD, "household_id")
    sizes = components.groupBy("household_id").count()
    return (
        card_contacts.select(CARD)
        .distinct()
        .join(components, CARD, "left")
        .selectExpr(CARD, f"nvl(household_id, {CARD}) AS household_id")
        .join(sizes, "household_id", "left")
        .selectExpr(CARD, "household_id", "nvl(count, 0) + 1 AS household_size")
    )


def segment_customers(
    invoices: DataFrame, as_of_date: date, num_segments: int = 5
) -> DataFrame:
    """Segment cards by recency, frequency and monetary value (RFM) using k-means."""
    cards = materialize(
        invoices.filter(has_card())
        .groupBy(CARD)
        .agg(
            F.expr("count(*) AS invoices"),
            total("TotalAmount").alias("total_spend"),
            F.datediff(F.lit(as_of_date), utc_date(F.max("ingested_at"))).alias(
                "idle_days"
            ),
        )
    )
    finite_spend = "IF(total_spend > 0 AND total_spend < double('inf'), total_spend, 0)"
    feature_exprs = ["log1p(invoices)", f"log1p({finite_spend})", "double(idle_days)"]
    stats = cards.selectExpr(
        *(f"struct(avg({e}), stddev_pop({e}))" for e in feature_exprs)
    ).first()
    if stats[0][0] is None:
        return cards.selectExpr("*", "0 AS segment")
    scaled = [
        (F.expr(feature_expr) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature_expr, (mean, stddev) in zip(feature_exprs, stats, strict=True)
    ]
    features_df = cards.withColumn("features", array_to_vector(F.array(scaled)))
    model = KMeans(
        k=num_segments, seed=1, maxIter=100, tol=5e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def predict_return_probabilities(
    invoices: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict the ``probability`` that each card seen before ``cutoff`` buys within the horizon.

    A logistic regression is trained on the horizon ending at the cutoff, so no data from the cutoff
    onwards leaks into the model. ``returned`` is the ground-truth label, included for evaluation.
    """
    visits = invoices.filter(has_card())
    training_cutoff = cutoff - timedelta(days=horizon_days)
    training = materialize(_build_visit_features(visits, training_cutoff, horizon_days))
    cards = _build_visit_features(visits, cutoff, horizon_days)
    num_examples, num_positives = training.selectExpr(
        "count(*)", "count_if(returned)"
    ).first()
    if num_positives in (0, num_examples):
        scored = cards.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    else:
        model_cols = {
            "features": array_to_vector("habits"),
            "label": F.expr("double(returned)"),
        }
        model = LogisticRegression(regParam=0.01, tol=1e-5).fit(
            training.withColumns(model_cols)
        )
        scored = model.transform(cards.withColumns(model_cols))
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select(CARD, "invoices_before", "returned", "probability")


def _build_visit_features(
    visits: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each card's recency, tenure and frequency features from visits before ``cutoff``.

    The ``returned`` label marks cards that bought again within ``horizon_days`` from the cutoff.
    """
    age_days = (
        F.unix_micros(_utc_midnight(cutoff)) - F.unix_micros("ingested_at")
    ) / DAY_MICROS
    decayed_counts = (
        f"log1p(sum(exp(-days_ago / {decay_days})))" for decay_days in (7, 28)
    )
    return (
        visits.select(CARD, age_days.alias("age"))
        .filter(f"age > -{horizon_days}")
        .selectExpr("*", "IF(age > 0, age, NULL) AS days_ago")
        .groupBy(CARD)
        .agg(
            F.expr("count(days_ago) AS invoices_before"),
            F.expr("any(age <= 0) AS returned"),
            F.expr(
                "array(min(days_ago), log1p(min(days_ago)), log1p(count(days_ago)),"
                f" log1p(count(days_ago) * min(days_ago) / max(days_ago)), {', '.join(decayed_counts)})"
                " AS habits"
            ),
        )
        .filter("invoices_before > 0")
    )


def _utc_midnight(day: date) -> Column:
    return F.lit(datetime.combine(day, time(), UTC))
