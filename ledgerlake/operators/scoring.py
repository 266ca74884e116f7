"""Customer churn scores and territory revenue forecasts.

Both are built from aggregates of the order history: per-customer recency, frequency and spend features for churn,
and per-territory monthly revenue for the forecast. The heavy work (reducing orders to those aggregates) is ordinary
Spark aggregation; the model is Spark ML's logistic regression, trained on the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import TOTAL, months_before, ts_lit
from ledgerlake.operators.sequence import smaller_values
from ledgerlake.sources.tables import ensure_checkpoint_dir

FEATURES = ["recency_days", "tenure_days", "orders_total", "orders_recent", "spend_log", "avg_gap_days"]


def _window_aggs(as_of: dt.datetime, recent_months: int, tag: str) -> list:
    """Per-customer aggregates over orders strictly before ``as_of``, named with ``tag``."""
    before = F.col("order_date") < ts_lit(as_of)
    recent = before & (F.col("order_date") >= ts_lit(months_before(as_of, recent_months)))
    return [
        F.max(F.when(before, F.col("order_date"))).alias(f"{tag}_last"),
        F.min(F.when(before, F.col("order_date"))).alias(f"{tag}_first"),
        F.count(F.when(before, F.lit(1))).alias(f"{tag}_orders"),
        F.count(F.when(recent, F.lit(1))).alias(f"{tag}_recent"),
        F.sum(F.when(before, F.col("total_due"))).cast("double").alias(f"{tag}_spend"),
    ]


def _features(tag: str, as_of: dt.datetime) -> list:
    """Model features from the aggregates of :func:`_window_aggs` with the same tag."""
    moment = f"TIMESTAMP_NTZ '{as_of:%Y-%m-%d %H:%M:%S}'"
    days = 86400.0
    recency = F.expr(f"timestampdiff(SECOND, {tag}_last, {moment})") / days
    tenure = F.expr(f"timestampdiff(SECOND, {tag}_first, {moment})") / days
    return [
        recency.alias("recency_days"),
        tenure.alias("tenure_days"),
        F.col(f"{tag}_orders").cast("double").alias("orders_total"),
        F.col(f"{tag}_recent").cast("double").alias("orders_recent"),
        F.log1p(F.greatest(F.coalesce(F.col(f"{tag}_spend"), F.lit(0.0)), F.lit(0.0))).alias("spend_log"),
        (tenure / F.col(f"{tag}_orders")).alias("avg_gap_days"),
    ]


def churn_scores(headers: DataFrame, cutoff: dt.datetime, horizon_months: int = 6) -> DataFrame:
    """Score every customer with an order before ``cutoff`` by the chance of no order in the next
    ``horizon_months``.

    The model is trained one horizon earlier: features from orders before ``cutoff - horizon`` and labels from the
    window ``[cutoff - horizon, cutoff)``, so nothing at or after ``cutoff`` is used. Training features, labels and
    scoring features all come from one grouping of the orders by customer, with conditional aggregates per window.
    """
    train_at = months_before(cutoff, horizon_months)
    per_customer = (
        headers.filter(F.col("order_date") < ts_lit(cutoff))
        .groupBy("customer_id")
        .agg(
            *_window_aggs(train_at, horizon_months, "t"),
            *_window_aggs(cutoff, horizon_months, "s"),
            F.count(F.when(F.col("order_date") >= ts_lit(train_at), F.lit(1))).alias("__active_after"),
        )
    )
    # The scaler, the classifier and the scores all read these figures; written once, the orders are read once.
    ensure_checkpoint_dir(headers.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    train = per_customer.filter(F.col("t_orders") > 0).select(
        *_features("t", train_at),
        F.when(F.col("__active_after") > 0, F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"),
    )
    score = per_customer.select("customer_id", *_features("s", cutoff))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="__raw")
    scaler = StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True).fit(
        assemble.transform(train)
    )
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001).fit(
        scaler.transform(assemble.transform(train))
    )
    scored = classifier.transform(scaler.transform(assemble.transform(score)))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_score"))


def rfm_scores(headers: DataFrame) -> DataFrame:
    """Each buying customer's last order, number of orders and spending, each also as a score from 1 to 5.

    A score is ``1 + floor(5 * lower / customers)``, where ``lower`` counts the customers with a strictly smaller value.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    scored = headers.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_due").cast(TOTAL).alias("total_spent"),
    ).checkpoint(eager=True)
    moment = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', last_order_date)")
    measures = {"recency_score": moment, "frequency_score": F.col("order_count"), "monetary_score": F.col("total_spent")}
    return with_scores(scored, {name: value.cast(TOTAL) for name, value in measures.items()})


def with_scores(rows: DataFrame, measures: dict[str, Column], scores: int = 5) -> DataFrame:
    """Adds for each of ``measures`` a column that rates its value from 1 to ``scores`` by the share of smaller values.

    Equal values get equal scores, and nulls count as the largest. All measures need one type. Only their distinct values are
    sorted, once for all of them, to find the few values where a score begins; the rows themselves stay where they are.
    """
    total = rows.count()
    each = F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items())))
    placed = smaller_values(rows.select(each), "measure", "value")
    reached = [F.min(F.when(scores * F.col("smaller") >= k * total, F.struct(F.col("value").isNull().alias("none"), "value"))) for k in range(1, scores)]
    begins = {r["measure"]: r["begins"] for r in placed.groupBy("measure").agg(F.array(*reached).alias("begins")).collect()}
    for name, value in measures.items():
        score = F.lit(1)
        for start in begins.get(name, []):
            if start is not None:
                at_least = F.lit(False) if start["none"] else F.coalesce(value >= F.lit(start["value"]), F.lit(False))
                score = score + (value.isNull() | at_least).cast("int")
        rows = rows.withColumn(name, score)
    return rows


def monthly_territory_revenue(headers: DataFrame, before: dt.datetime) -> DataFrame:
    """Revenue per territory and order month, from orders before ``before``."""
    return (
        headers.filter(F.col("order_date") < ts_lit(before))
        .groupBy("territory_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("total_due").cast("double").alias("revenue"))
    )


def revenue_forecast(headers: DataFrame, start: dt.datetime, horizon: int = 6) -> DataFrame:
    """Forecast each territory's monthly revenue for ``horizon`` months from ``start``.

    The forecast is the territory's mean monthly revenue over the twelve months before ``start`` (months without
    orders count as zero; a territory with a shorter history averages over the months since its first order).
    Back-tested on half-year horizons, this level beat seasonal-naive and drift variants, whose single-month
    anchors carry the noise of a heavy-tailed order value.
    """
    history = monthly_territory_revenue(headers, start)
    first = dt.date(start.year, start.month, 1)
    window_start = months_before(dt.datetime(first.year, first.month, 1), 12).date()
    per_territory = history.groupBy("territory_id").agg(
        F.coalesce(F.sum(F.when(F.col("month") >= F.lit(window_start), F.col("revenue"))), F.lit(0.0)).alias("__sum"),
        F.min("month").alias("__first"),
    )
    span = F.least(
        F.lit(12),
        F.greatest(F.lit(1), F.months_between(F.lit(first), F.col("__first")).cast("int")),
    )
    targets = F.sequence(F.lit(first), F.add_months(F.lit(first), horizon - 1), F.expr("INTERVAL 1 MONTH"))
    months = per_territory.select(
        "territory_id", (F.col("__sum") / span).alias("__level"), F.explode(targets).alias("month")
    )
    return months.select(
        "territory_id",
        F.year("month").cast("int").alias("sales_year"),
        F.month("month").cast("int").alias("sales_month"),
        F.col("__level").cast("double").alias("forecast_revenue"),
    )
