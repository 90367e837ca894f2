"""Small models over the sales history, trained and applied with Spark ML or aggregates.

- customer segments: k-means on scaled recency, frequency and spend of buyers;
- monthly demand forecast: a least-squares trend per product over its recent monthly units,
  computed from five sums per product (one aggregate, no per-product Python);
- special-customer propensity: logistic regression on a snapshot 90 days back, labelled by
  whether the customer's lifetime spend crossed the cashback threshold since.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import amount
from shoplake.operators.reports import sales_with_totals
from shoplake.session import reliable_checkpoint


def _date(v) -> F.Column:
    return F.lit(str(v)).cast("date")


# ---------------------------------------------------------------------------------------------
# segments


def rfm_features(sale_headers: DataFrame, sale_items: DataFrame, as_of) -> DataFrame:
    """``customer_id, recency_days, frequency, monetary`` for every buyer; a buyer without any
    dated sale gets the largest recency seen plus one day."""
    s = sales_with_totals(sale_headers.select("sale_id", "customer_id", "sale_date"), sale_items)
    per = (s.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id").agg(F.max("sale_date").alias("last"),
                                       F.count(F.lit(1)).alias("frequency"),
                                       F.coalesce(F.sum("revenue"), F.lit(0)).alias("monetary")))
    return per.select("customer_id",
                      F.datediff(_date(as_of), F.col("last")).alias("recency_days"),
                      "frequency", F.col("monetary").cast("double").alias("monetary"))


def customer_segments(features: DataFrame, k: int = 4, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Assign buyers to ``k`` segments with k-means, iterating until the centres settle.

    Returns ``(assignments, centres)``.  Features are log-scaled (spend and counts are heavy
    tailed) and standardized; segments are numbered by their mean spend, lowest first, so the
    numbering is stable across runs.  Fewer different buyers than ``k`` give a segment each.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rec_fill = features.agg(F.max("recency_days")).first()[0] or 0
    x = features.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.coalesce("recency_days", F.lit(rec_fill + 1)), F.lit(0)))
        .cast("double").alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"))
    k = min(k, x.select("r", "f", "m").distinct().limit(k).count())
    if k > 1:
        vec = VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw").transform(x)
        scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                                withStd=True).fit(vec).transform(vec)
        assigned = KMeans(k=k, seed=seed, maxIter=10_000, tol=1e-6, featuresCol="features",
                          predictionCol="cluster").fit(scaled).transform(scaled)
    else:
        assigned = x.withColumn("cluster", F.lit(0))
    order = (assigned.groupBy("cluster").agg(F.avg("monetary").alias("_mean"),
                                             F.count(F.lit(1)).alias("n_customers"),
                                             F.avg("recency_days").alias("avg_recency_days"),
                                             F.avg("frequency").alias("avg_frequency"))
             # at most k rows
             .withColumn("segment", (F.row_number().over(Window.orderBy("_mean", "cluster")) - 1)
                         .cast("int")))
    out = assigned.join(F.broadcast(order.select("cluster", "segment")), "cluster").select(
        "customer_id", "segment", "recency_days", "frequency",
        F.col("monetary").cast("decimal(18,2)").alias("monetary"))
    centres = order.select("segment", "n_customers", "avg_recency_days", "avg_frequency",
                           F.col("_mean").alias("avg_monetary"))
    return out, centres


# ---------------------------------------------------------------------------------------------
# demand forecast


def monthly_units(products: DataFrame, sale_headers: DataFrame, sale_items: DataFrame,
                  as_of, months: int) -> DataFrame:
    """``product_id, t, units`` for every catalogue product and each of the ``months`` months
    ending with the month of ``as_of`` (t = 0 is the oldest), zero-filled."""
    end = _date(as_of)
    first = F.add_months(F.trunc(end, "month"), -(months - 1))
    per_sale = sale_items.groupBy("sale_id", "product_id").agg(F.sum("quantity").alias("q"))
    dated = (per_sale.join(sale_headers.select("sale_id", "sale_date")
                           .where(F.col("sale_date").between(first, end)), "sale_id")
             .withColumn("t", F.months_between(F.trunc("sale_date", "month"), first).cast("int"))
             .groupBy("product_id", "t").agg(F.coalesce(F.sum("q"), F.lit(0)).alias("units")))
    grid = products.select("product_id").withColumn("t", F.explode(F.sequence(F.lit(0),
                                                                               F.lit(months - 1))))
    return (grid.join(dated, ["product_id", "t"], "left")
            .select("product_id", "t", F.coalesce("units", F.lit(0)).cast("double").alias("units")))


def forecast_monthly_units(products: DataFrame, sale_headers: DataFrame, sale_items: DataFrame,
                           as_of="2026-06-30", months: int = 12) -> DataFrame:
    """Next month's units per product from a least-squares line through its last ``months``
    months of units (missing months count as zero), floored at zero."""
    hist = monthly_units(products, sale_headers, sale_items, as_of, months)
    s = hist.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("units")).alias("sty"), F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.max(F.when(F.col("t") == months - 1, F.col("units"))).alias("last_month_units"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    nxt = F.add_months(F.trunc(_date(as_of), "month"), 1)
    return (s.select("product_id", slope.alias("trend"), intercept.alias("_b"), "n",
                     "last_month_units", (F.col("sy") / F.col("n")).alias("mean_units"))
            .join(products.select("product_id", "name"), "product_id")
            .select("product_id", "name",
                    F.year(nxt).alias("next_year"), F.month(nxt).alias("next_month"),
                    F.greatest(F.lit(0.0), F.col("_b") + F.col("trend") * F.lit(float(months)))
                    .alias("forecast_units"),
                    "trend", "mean_units", "last_month_units",
                    F.col("n").cast("int").alias("history_months")))


# ---------------------------------------------------------------------------------------------
# propensity


def _snapshot(sale_headers: DataFrame, sale_items: DataFrame, at, window_days: int, as_of) -> DataFrame:
    """Per customer, features from the sales up to ``at``.  Sales without a date, or dated after
    ``as_of`` by mistake, count as old ones: cashback counts them too."""
    dated = F.when(F.col("sale_date") <= _date(as_of), F.col("sale_date")).alias("sale_date")
    s = sales_with_totals(sale_headers.select("sale_id", "customer_id", dated), sale_items) \
        .where(F.col("customer_id").isNotNull() & F.coalesce(F.col("sale_date") <= _date(at), F.lit(True)))
    recent = F.col("sale_date") > F.date_sub(_date(at), window_days)
    return s.groupBy("customer_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("spend"),
        F.count(F.lit(1)).cast("double").alias("n_sales"),
        F.coalesce(F.sum(F.when(recent, F.col("revenue"))), F.lit(0)).cast("double")
        .alias("recent_spend"),
        F.sum(F.when(recent, 1).otherwise(0)).cast("double").alias("recent_sales"),
        F.datediff(_date(at), F.max("sale_date")).cast("double").alias("recency"))


def _features(customers: DataFrame, snap: DataFrame) -> DataFrame:
    return (customers.select("customer_id", F.coalesce(F.col("age"), F.lit(0)).cast("double")
                             .alias("age"))
            .join(snap, "customer_id", "left")
            .select("customer_id", "age",
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in
                      ("spend", "n_sales", "recent_spend", "recent_sales")],
                    F.coalesce("recency", F.lit(9999.0)).alias("recency")))


FEATURES = ("spend", "n_sales", "recent_spend", "recent_sales", "recency", "age")


def special_customer_propensity(customers: DataFrame, sale_headers: DataFrame,
                                sale_items: DataFrame, as_of="2026-06-30", horizon_days: int = 90,
                                threshold=Decimal("500"), holdout: float = 0.2):
    """Train on the snapshot ``horizon_days`` before ``as_of`` (label: spend crossed the
    threshold by ``as_of``), score every customer on the ``as_of`` snapshot.

    Returns ``(scores, metrics)``: ``customer_id, spend_to_date, already_over, probability``
    (1.0 for customers already over the threshold) and one row with the held-out AUC and
    accuracy of customers not yet over at training time.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    as_of_d = _dt.date.fromisoformat(str(as_of))
    past = as_of_d - _dt.timedelta(days=horizon_days)
    thr = float(threshold)
    train_x = _features(customers, _snapshot(sale_headers, sale_items, past, horizon_days, as_of_d))
    later = _snapshot(sale_headers, sale_items, as_of_d, horizon_days, as_of_d) \
        .select("customer_id", F.col("spend").alias("_later"))
    data = (train_x.where(F.col("spend") <= thr).join(later, "customer_id", "left")
            .withColumn("label", (F.coalesce("_later", F.lit(0.0)) > thr).cast("double"))
            .withColumn("_fold", (F.abs(F.xxhash64("customer_id")) % 100) < int(holdout * 100)))
    # fitting, evaluation and scoring each pass over it: compute it once
    data = reliable_checkpoint(data)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train = assembler.transform(data.where(~F.col("_fold")))
    scaler_model = scaler.fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            tol=1e-4)
    model = lr.fit(scaler_model.transform(train))
    test = model.transform(scaler_model.transform(assembler.transform(data.where(F.col("_fold")))))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(test)
    acc = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    now = reliable_checkpoint(
        _features(customers, _snapshot(sale_headers, sale_items, as_of_d, horizon_days, as_of_d)))
    scored = model.transform(scaler_model.transform(assembler.transform(now)))
    from pyspark.ml.functions import vector_to_array

    scores = scored.select(
        "customer_id", F.col("spend").cast("decimal(18,2)").alias("spend_to_date"),
        (F.col("spend") > thr).alias("already_over"),
        F.when(F.col("spend") > thr, F.lit(1.0))
        .otherwise(vector_to_array("probability")[1]).alias("probability"))
    metrics = customers.sparkSession.createDataFrame(
        [(float(auc), float(acc or 0.0))], "holdout_auc double, holdout_accuracy double")
    return scores, metrics


def restock_plan(products: DataFrame, forecast: DataFrame) -> DataFrame:
    """Units to order per product so that stock on hand covers next month's forecast demand:
    ``order_units = max(0, ceil(forecast_units) - stock)``, a NULL or negative stock counting
    as nothing on hand.  Products that need no order are listed with zero."""
    on_hand = F.greatest(F.coalesce(F.col("stock"), F.lit(0)), F.lit(0))
    need = F.ceil(F.col("forecast_units")).cast("bigint")
    return (forecast.select("product_id", "name", "next_year", "next_month", "forecast_units")
            .join(products.select("product_id", "stock"), "product_id")
            .select("product_id", "name", "stock", "next_year", "next_month", "forecast_units",
                    F.greatest(need - on_hand, F.lit(0)).cast("bigint").alias("order_units")))
