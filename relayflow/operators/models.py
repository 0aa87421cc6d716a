"""Learned and statistical models over the replay, with Spark ML.

* :func:`fate_features` / :func:`fate_predictor` -- will a waiting message be
  collected before it is evicted?  Logistic regression on features known when
  the message is queued, trained on earlier messages, scored on later ones.
* :func:`sender_clusters` -- k-means over per-sender traffic profiles.
* :func:`traffic_forecast` -- next-day hourly message volume per relay from
  the mean of the same hour on earlier days, with a one-day backtest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayflow.operators import reports
from relayflow.operators.replay import RelayReplay

FATE_FEATURES = ["hour", "has_file", "no_recipient", "depth", "rcpt_announces", "sender_parcels", "to_self"]


def fate_features(r: RelayReplay, cutoff) -> DataFrame:
    """One row per waiting message: features, ``label`` (1 drained, 0 evicted, NULL pending), ``split``.

    Per-name activity is counted on messages and announces before ``cutoff``
    only, so training rows carry no information from the scored period.
    """
    f = r.fates.select("relay", "seq", "ts", "sender", "recipient", "fate")
    depth = reports.backlog_depth_timeline(r).select("relay", "seq", "depth")
    flags = r.parcels.select("relay", "seq", "has_file")
    early_ann = r.announces.where(F.col("ts") < cutoff).groupBy("relay", "name").agg(
        F.count(F.lit(1)).alias("rcpt_announces")
    )
    early_sent = r.parcels.where(F.col("ts") < cutoff).groupBy("sender").agg(F.count(F.lit(1)).alias("sender_parcels"))
    rows = (
        f.join(depth, ["relay", "seq"], "left").join(flags, ["relay", "seq"], "left")
        .join(early_ann.withColumnRenamed("name", "recipient"), ["relay", "recipient"], "left")
        .join(early_sent, "sender", "left")
    )
    return rows.select(
        "relay", "seq", "recipient", "fate",
        F.hour("ts").cast("double").alias("hour"),
        F.col("has_file").cast("double").alias("has_file"),
        F.col("recipient").isNull().cast("double").alias("no_recipient"),
        F.coalesce(F.col("depth"), F.lit(0)).cast("double").alias("depth"),
        F.log1p(F.coalesce(F.col("rcpt_announces"), F.lit(0))).alias("rcpt_announces"),
        F.log1p(F.coalesce(F.col("sender_parcels"), F.lit(0))).alias("sender_parcels"),
        F.coalesce(F.col("sender") == F.col("recipient"), F.lit(False)).cast("double").alias("to_self"),
        F.when(F.col("fate") == "drained", 1.0).when(F.col("fate") == "evicted", 0.0).alias("label"),
        F.when(F.col("ts") < cutoff, "train").otherwise("test").alias("split"),
    )


def fate_predictor(r: RelayReplay, cutoff) -> DataFrame:
    """Scores ``p_drained`` for every waiting message after ``cutoff``, trained on earlier ones."""
    data = fate_features(r, cutoff)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FATE_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(data.where(F.col("split") == "test"))
    return scored.select(
        "relay", "seq", "recipient", "fate", "label",
        vector_to_array("probability")[1].alias("p_drained"),
    )


SENDER_FEATURES = ["volume", "fanout", "file_share", "night_share", "error_share", "announce_rate"]


def sender_profiles(r: RelayReplay) -> DataFrame:
    """Per sender: log volume, log distinct recipients, file share, share sent 00-06 UTC,
    share of invalid frames on its connections, announces per message (log)."""
    p = r.parcels.where(F.col("sender").isNotNull())
    per = p.groupBy("sender").agg(
        F.log1p(F.count(F.lit(1))).alias("volume"),
        F.log1p(F.countDistinct("recipient")).alias("fanout"),
        F.avg(F.col("has_file").cast("double")).alias("file_share"),
        F.avg((F.hour("ts") < 6).cast("double")).alias("night_share"),
        F.count(F.lit(1)).alias("_n"),
    )
    conns = r.announces.select("relay", "conn_id", F.col("name").alias("sender")).distinct()
    frames = r.events.where(F.col("kind") == "frame").select("relay", "conn_id", "error", "is_announce")
    health = conns.join(frames, ["relay", "conn_id"]).groupBy("sender").agg(
        F.avg(F.col("error").isNotNull().cast("double")).alias("error_share"),
        F.sum(F.col("is_announce").cast("long")).alias("_ann"),
    )
    out = per.join(health, "sender", "left")
    return out.select(
        "sender", "volume", "fanout", "file_share", "night_share",
        F.coalesce("error_share", F.lit(0.0)).alias("error_share"),
        F.log1p(F.coalesce(F.col("_ann"), F.lit(0)) / F.col("_n")).alias("announce_rate"),
    )


def sender_clusters(r: RelayReplay, k: int = 4, seed: int = 7) -> DataFrame:
    profiles = sender_profiles(r)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=SENDER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(profiles)
    return model.transform(profiles).select("sender", "cluster", *SENDER_FEATURES)


def hourly_volume(r: RelayReplay) -> DataFrame:
    """Messages per relay and UTC hour, with zero hours filled between each relay's first and last hour."""
    counts = r.parcels.groupBy("relay", F.date_trunc("hour", "ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.groupBy("relay").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    hours = span.select("relay", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return hours.join(counts, ["relay", "hour"], "left").fillna(0, ["n"])


def _seasonal_mean(history: DataFrame, target_day) -> DataFrame:
    by_hour = history.groupBy("relay", F.hour("hour").alias("h")).agg(F.avg("n").alias("forecast"))
    return by_hour.select(
        "relay", (F.to_timestamp(F.lit(target_day)) + F.make_dt_interval(hours=F.col("h"))).alias("hour_start"),
        "h", "forecast",
    )


def traffic_forecast(r: RelayReplay) -> DataFrame:
    """Forecast of the day after the log, per relay and hour, with the error of the same
    method when it forecast the log's last day from the days before it."""
    vol = hourly_volume(r).withColumn("day", F.to_date("hour"))
    last_day = vol.agg(F.max("day")).first()[0]
    full_days = vol.where(F.col("day") < F.lit(last_day))
    backtest = _seasonal_mean(full_days, str(last_day)).join(
        vol.where(F.col("day") == F.lit(last_day)).select("relay", F.hour("hour").alias("h"), "n"), ["relay", "h"], "left"
    ).fillna(0, ["n"])
    errors = backtest.groupBy("relay").agg(
        F.avg(F.abs(F.col("forecast") - F.col("n"))).alias("backtest_mae"),
        F.avg(F.col("n").cast("double")).alias("backtest_mean"),
    )
    nxt = _seasonal_mean(vol, str(last_day + dt.timedelta(days=1)))
    return nxt.join(errors, "relay", "left").select("relay", "hour_start", "forecast", "backtest_mae", "backtest_mean")
