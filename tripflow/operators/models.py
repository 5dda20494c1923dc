"""Models over the processed trips: zone flow ranking, fare checks, tipping,
demand forecasting and category calibration.

Fitting reduces the trips to sufficient statistics or to Spark ML's distributed
optimisers; only a handful of numbers (coefficients, totals) ever reach the
driver, whatever the size of the trip table.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.zones import BROADCAST_ROW_LIMIT, bounded_broadcast
from tripflow.session import checkpoint_root


def _n():
    """Row count of a group."""
    return F.count(F.lit(1))


# Damping factor of the zone flow ranking.
DAMPING = 0.85


def _flow_edges(processed: DataFrame) -> DataFrame:
    trips = processed.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
    return trips.groupBy(F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst")).agg(_n().alias("w"))


def zone_flow_rank(processed: DataFrame, damping: float = DAMPING, tol: float = 1e-10,
                   max_iter: int = 1_000, check_every: int = 10, max_nodes: int = BROADCAST_ROW_LIMIT,
                   max_vector_nodes: int = 100_000) -> DataFrame:
    """Stationary rank of each zone in the trip-weighted flow graph.

    With uniform teleport and dangling mass spread uniformly, the rank is
    proportional to x = 1 + d * P^T x, where P holds each zone's outgoing trip
    shares; x is solved for and normalised to sum to 1.  The
    trips are reduced once to the weighted edge list, hash-partitioned by
    destination and checkpointed; every step after that works on edges only.

    Up to `max_vector_nodes` nodes the value vectors are held like a model's
    weight vector and the system is solved by GMRES: each matrix product ships
    the vector to the tasks inside the plan, sums the weighted inflow per
    destination over the edge partitions (no shuffle, as the edges are already
    partitioned by destination) and returns one number per node.  Larger graphs
    keep the values in a DataFrame and run power iteration, joining them to the
    edges each step, until the step change is below `tol` relative.
    """
    spark = processed.sparkSession
    checkpoint_root(spark)
    edges = _flow_edges(processed)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    edges = (edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
             .repartition("dst").checkpoint())
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().checkpoint())
    n_nodes = nodes.count()
    if n_nodes <= max_vector_nodes:
        x = _krylov_solve(edges, nodes, damping, tol, max_iter)
    else:
        x = _power_iteration(edges, nodes, damping, tol, max_iter, check_every, n_nodes <= max_nodes)
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").cast("int").alias("location_id"), (F.col("x") / F.lit(total)).alias("rank"))


def _krylov_solve(edges: DataFrame, nodes: DataFrame, damping: float, tol: float,
                  max_matvec: int, restart: int = 40) -> DataFrame:
    """Solve (I - d P^T) x = 1 by restarted GMRES with a distributed product.

    Node ids are numbered once (the caller bounds their count, so the value
    vectors are held like a model's weight vectors).  Each product P^T v is one
    narrow aggregation over the destination-partitioned edges that looks up the
    source value by number; the small Krylov basis and least-squares problem
    stay on the driver.  GMRES needs a few dozen products where plain power
    iteration needs well over a hundred for the same accuracy.  The matrix is
    an M-matrix with condition number at most (1 + d) / (1 - d), so a residual
    below `tol` bounds the relative error of x by a small multiple of it.
    """
    spark = edges.sparkSession
    ids = sorted(r[0] for r in nodes.collect())
    n = len(ids)
    number = spark.createDataFrame(list(enumerate(ids)), "ix int, node bigint")
    edges = (edges.join(F.broadcast(number.withColumnRenamed("node", "src").withColumnRenamed("ix", "src_ix")),
                        "src")
             .join(F.broadcast(number.withColumnRenamed("node", "dst").withColumnRenamed("ix", "dst_ix")), "dst")
             .select("src_ix", "dst_ix", "p").repartition("dst_ix").checkpoint())
    used = 0

    def apply(v: np.ndarray) -> np.ndarray:
        nonlocal used
        used += 1
        values = F.lit([float(a) for a in v])
        inflow = (edges.groupBy("dst_ix")
                  .agg(F.sum(F.col("p") * F.element_at(values, F.col("src_ix") + 1)).alias("_in"))
                  .collect())
        out = v.copy()
        for ix, val in inflow:
            out[ix] -= damping * val
        return out

    b = np.ones(n)
    b_norm = float(np.linalg.norm(b))
    x = np.ones(n)
    r = b - apply(x)
    while used < max_matvec:
        beta = float(np.linalg.norm(r))
        if beta <= tol * b_norm:
            break
        basis = [r / beta]
        h = np.zeros((restart + 1, restart))
        y = np.zeros(0)
        for j in range(restart):
            w = apply(basis[j])
            for i in range(j + 1):
                h[i, j] = float(w @ basis[i])
                w = w - h[i, j] * basis[i]
            h[j + 1, j] = float(np.linalg.norm(w))
            rhs = np.zeros(j + 2)
            rhs[0] = beta
            y = np.linalg.lstsq(h[:j + 2, :j + 1], rhs, rcond=None)[0]
            residual = float(np.linalg.norm(rhs - h[:j + 2, :j + 1] @ y))
            if residual <= tol * b_norm or h[j + 1, j] <= 1e-300 or used >= max_matvec:
                break
            basis.append(w / h[j + 1, j])
        x = x + np.column_stack(basis[:len(y)]) @ y
        r = b - apply(x)
    if float(np.linalg.norm(r)) > tol * b_norm:
        raise RuntimeError(f"zone ranks did not converge within {max_matvec} steps")
    return spark.createDataFrame([(int(i), float(v)) for i, v in zip(ids, x)], "node bigint, x double")


def _power_iteration(edges: DataFrame, nodes: DataFrame, damping: float, tol: float, max_iter: int,
                     check_every: int, broadcast_values: bool) -> DataFrame:
    """x = 1 + d P^T x by repeated steps over the destination-partitioned edges.

    Each step joins the node values (broadcast when the node count allows) to the
    edges on the source and sums by destination, which the edge partitioning
    already satisfies, so a step runs without a shuffle of the edges.  Every
    `check_every` steps the values are checkpointed, cutting the lineage, and
    convergence is tested.
    """
    def step(x: DataFrame) -> DataFrame:
        values = x.select(F.col("node").alias("src"), F.col("x").alias("_x"))
        values = F.broadcast(values) if broadcast_values else values
        return (edges.join(values, "src", "left")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("p") * F.coalesce(F.col("_x"), F.lit(1.0))).alias("_in"))
                .select("node", (F.lit(1.0) + F.lit(damping) * F.col("_in")).alias("x")))

    # Nodes without incoming trips keep x = 1; only nodes with inflow are iterated.
    x = edges.select(F.col("dst").alias("node")).distinct().select("node", F.lit(1.0).alias("x"))
    for i in range(1, max_iter + 1):
        nxt = step(x)
        if i % check_every == 0:
            nxt = nxt.checkpoint()
            delta = (nxt.join(x.withColumnRenamed("x", "_old"), "node")
                     .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x"))).first()[0])
            x = nxt
            if delta is None or delta < tol:
                break
        else:
            x = nxt
    else:
        raise RuntimeError(f"zone ranks did not converge within {max_iter} steps")
    return nodes.join(x, "node", "left").select("node", F.coalesce(F.col("x"), F.lit(1.0)).alias("x"))


def fare_regression(processed: DataFrame) -> DataFrame:
    """Ordinary least squares of total amount on distance and duration.

    One pass computes means, variances and covariances with Spark's numerically
    stable merging aggregates; the two slopes solve the 2x2 normal equations of
    the centred data and the intercept follows from the means.  With an
    intercept the residuals have mean zero, so the mean squared residual is
    var(y) - b1 cov(x1, y) - b2 cov(x2, y), taken from the same pass: the trips
    are read once.
    """
    x1, x2, y = F.col("trip_distance"), F.col("trip_duration"), F.col("total_amount")
    s = processed.agg(_n().alias("n"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"), F.avg(y).alias("my"),
                      F.var_pop(x1).alias("v11"), F.var_pop(x2).alias("v22"), F.var_pop(y).alias("vyy"),
                      F.covar_pop(x1, x2).alias("v12"), F.covar_pop(x1, y).alias("c1"),
                      F.covar_pop(x2, y).alias("c2")).first()
    det = s["v11"] * s["v22"] - s["v12"] ** 2
    b1 = (s["v22"] * s["c1"] - s["v12"] * s["c2"]) / det
    b2 = (s["v11"] * s["c2"] - s["v12"] * s["c1"]) / det
    b0 = s["my"] - b1 * s["m1"] - b2 * s["m2"]
    mse = max(s["vyy"] - b1 * s["c1"] - b2 * s["c2"], 0.0)
    spark = processed.sparkSession
    schema = "intercept double, b_distance double, b_duration double, n bigint, rmse double"
    return spark.createDataFrame([(float(b0), float(b1), float(b2), int(s["n"]), math.sqrt(mse))], schema)


def fare_residual_outliers(processed: DataFrame, model: DataFrame | None = None, k: float = 4.0) -> DataFrame:
    """Trips whose total amount is more than `k` root mean squared residuals away
    from the fitted fare model (fitted on the same rows unless `model` is given)."""
    m = (model or fare_regression(processed)).first()
    predicted = (F.lit(m["intercept"]) + F.lit(m["b_distance"]) * F.col("trip_distance")
                 + F.lit(m["b_duration"]) * F.col("trip_duration"))
    return (processed.select("trip_id", "run_date", "total_amount", predicted.alias("predicted"))
            .withColumn("residual", F.col("total_amount") - F.col("predicted"))
            .where(F.abs(F.col("residual")) > F.lit(k * m["rmse"])))


def _log_feature(c: str) -> F.Column:
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


def tip_features(cleaned: DataFrame) -> DataFrame:
    """Card trips with a tipped label and the model inputs: pickup hour and zone
    (categorical), and log distance and duration (robust to meter faults)."""
    card = cleaned.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    return card.select(
        "trip_id",
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        F.col("pickup_hour").cast("string").alias("hour_key"),
        F.coalesce(F.col("PULocationID").cast("string"), F.lit("none")).alias("zone_key"),
        _log_feature("trip_distance").alias("log_distance"),
        _log_feature("trip_duration").alias("log_duration"),
    )


def binned_auc(scored: DataFrame, score: str, label: str, bins: int = 10_000) -> float:
    """Area under the ROC curve from per-bin label counts.

    Scores in [0, 1] fall into `bins` equal-width bins; each bin's positive and
    negative counts come from one partial aggregation, so at most `bins + 1`
    rows reach the driver however large the scored set is.  A positive beats
    every negative in a lower bin and ties half of those in its own bin, which
    differs from the exact statistic only for pairs closer than 1 / `bins`.
    """
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins)).cast("int")
    pos = F.col(label).cast("double")
    counts = (scored.groupBy(b.alias("b")).agg(F.sum(pos).alias("pos"), F.sum(1.0 - pos).alias("neg"))
              .orderBy("b").collect())
    total_pos = sum(r["pos"] for r in counts)
    total_neg = sum(r["neg"] for r in counts)
    if not total_pos or not total_neg:
        return float("nan")
    wins, below = 0.0, 0.0
    for r in counts:
        wins += r["pos"] * (below + 0.5 * r["neg"])
        below += r["neg"]
    return wins / (total_pos * total_neg)


def tip_likelihood_model(cleaned: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Logistic model of the chance that a card trip is tipped, with held-out metrics.

    Trains on a seeded random split of card trips and reports the held-out area
    under the ROC curve, accuracy at 0.5 against always predicting the majority
    class, the base tip rate and the mean predicted probability (calibration).
    """
    # The fit and the metrics pass over the features many times; keep them
    # (spilling to disk as needed, rebuilt from lineage if an executor is lost).
    data = tip_features(cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_tip_model(cleaned.sparkSession, data, test_share, seed)
    finally:
        data.unpersist()


def _fit_tip_model(spark: SparkSession, data: DataFrame, test_share: float, seed: int) -> DataFrame:
    train, test = data.randomSplit([1.0 - test_share, test_share], seed)
    stages = [
        StringIndexer(inputCols=["hour_key", "zone_key"], outputCols=["hour_ix", "zone_ix"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["hour_ix", "zone_ix"], outputCols=["hour_vec", "zone_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["hour_vec", "zone_vec", "log_distance", "log_duration"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train)
    # Score from the fitted coefficients with built-in expressions: the fitted
    # model keeps its training summary, and with it the session, in its own
    # scoring function, which cannot be shipped to executors once the session
    # has tracked an observation.
    fitted = model.stages[-1]
    coef = F.array(*[F.lit(float(c)) for c in fitted.coefficients.toArray()])
    margin = F.aggregate(F.zip_with(vector_to_array("features"), coef, lambda x, w: x * w),
                         F.lit(float(fitted.intercept)), lambda acc, v: acc + v)
    scored = (PipelineModel(stages=model.stages[:-1]).transform(test)
              .withColumn("p", 1.0 / (1.0 + F.exp(-margin)))
              .withColumn("prediction", (F.col("p") > 0.5).cast("double")))
    auc = binned_auc(scored, "p", "label")
    m = scored.agg(_n().alias("test_rows"), F.avg("label").alias("base_rate"), F.avg("p").alias("mean_p"),
                   F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
    train_rows = train.count()
    base = m["base_rate"] or 0.0
    schema = ("train_rows bigint, test_rows bigint, base_rate double, mean_predicted double, "
              "auc double, accuracy double, majority_accuracy double")
    return spark.createDataFrame([(train_rows, m["test_rows"], base, m["mean_p"], float(auc), m["accuracy"],
                                   max(base, 1.0 - base))], schema)


def zone_demand_forecast(processed: DataFrame, target: dt.date | None = None, half_life_weeks: float = 4.0,
                         start: dt.date | None = None) -> DataFrame:
    """Hourly trips expected per pickup zone on `target` (default: the day after
    the last pickup date), from the same weekday's history.

    The forecast for (zone, hour) is the mean trips of that zone and hour over
    every earlier date with the target's weekday, weighting a date `k` weeks back
    by 0.5 ** (k / half_life_weeks); dates without trips count as zero.  It is
    one weighted aggregation over the trips plus a weight total over the
    calendar, so it scales with the trip table.
    """
    spark = processed.sparkSession
    bounds = processed.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    first = start or bounds[0]
    target = target or (bounds[1] + dt.timedelta(days=1))
    dow = target.isoweekday()
    history = processed.where((F.col("pickup_date") >= F.lit(first)) & (F.col("pickup_date") < F.lit(target))
                              & F.col("pulocationid").isNotNull())
    weeks_back = F.date_diff(F.lit(target), F.col("pickup_date")) / F.lit(7.0)
    weight = F.pow(F.lit(0.5), weeks_back / F.lit(half_life_weeks))
    same_day = history.where(((F.dayofweek("pickup_date") + 5) % 7 + 1) == F.lit(dow))
    weighted = same_day.groupBy("pulocationid", "pickup_hour").agg(F.sum(weight).alias("_w"))
    dates = [first + dt.timedelta(days=i) for i in range((target - first).days)]
    denom = sum(0.5 ** (((target - d).days / 7.0) / half_life_weeks) for d in dates if d.isoweekday() == dow)
    if denom == 0:
        return spark.createDataFrame([], "pulocationid int, forecast_date date, pickup_hour int, "
                                         "forecast_trips double, history_days bigint")
    days = sum(1 for d in dates if d.isoweekday() == dow)
    return weighted.select("pulocationid", F.lit(target).alias("forecast_date"), "pickup_hour",
                           (F.col("_w") / F.lit(denom)).alias("forecast_trips"),
                           F.lit(days).cast("bigint").alias("history_days"))


def trip_category_model_calibration(processed: DataFrame, labels: tuple[str, ...] = ("Short", "Medium", "Long"),
                                    test_share: float = 0.2, seed: int = 7, depth: int = 4) -> DataFrame:
    """Confusion table of trip categories predicted from distance alone.

    A depth-limited decision tree learns distance cut points on a seeded
    training split; the held-out rows give, per actual and predicted category,
    the trips and their share of the actual category (the diagonal is recall).
    """
    data = (processed.select("trip_category", F.col("trip_distance").cast("double").alias("trip_distance"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train, test = data.randomSplit([1.0 - test_share, test_share], seed)
        indexer = StringIndexer(inputCol="trip_category", outputCol="label", stringOrderType="alphabetAsc")
        stages = [indexer, VectorAssembler(inputCols=["trip_distance"], outputCol="features"),
                  DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=depth, seed=seed)]
        model = Pipeline(stages=stages).fit(train)
        names = model.stages[0].labels
        mapping = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(float(i)), F.lit(n))])
        scored = model.transform(test).withColumn("predicted_category", mapping[F.col("prediction")])
        counts = scored.groupBy(F.col("trip_category").alias("actual_category"), "predicted_category").agg(
            _n().alias("trips"))
        totals = scored.groupBy(F.col("trip_category").alias("actual_category")).agg(_n().alias("_actual"))
        table = (counts.join(bounded_broadcast(totals), "actual_category")
                 .select("actual_category", "predicted_category", "trips",
                         (F.col("trips") / F.col("_actual")).alias("share_of_actual")))
        # At most one row per pair of category labels, so the table is small.
        return processed.sparkSession.createDataFrame(table.collect(), table.schema)
    finally:
        data.unpersist()

