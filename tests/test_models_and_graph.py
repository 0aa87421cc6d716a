import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from relayflow.operators import logs
from relayflow.plans import reports
from relayflow.sources import read_frames


def test_contact_components_equal_union_find(spark, sf001):
    env = logs.ingest_frames(read_frames(spark, sf001)).where("is_parcel").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in env:
        a, b = e.sender, e.recipient
        if a and b and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.name: (r.component, r.size) for r in reports.contact_components(spark, sf001).collect()}
    assert got == expected


def test_fate_predictor_beats_chance_on_held_out_messages(spark, data_root):
    scored = reports.fate_predictor(spark, os.path.join(data_root, "sf0.1")).where("label is not null")
    labels = {r.label for r in scored.select("label").distinct().collect()}
    assert labels == {0.0, 1.0}
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_drained").evaluate(scored)
    assert auc > 0.7


def test_sender_clusters_and_forecast_shapes(spark, sf001):
    clusters = reports.sender_behavior_clusters(spark, sf001).collect()
    senders = [c.sender for c in clusters]
    assert len(senders) == len(set(senders)) and {c.cluster for c in clusters} <= set(range(4))
    fc = reports.traffic_forecast(spark, sf001)
    per_relay = fc.groupBy("relay").agg(F.count(F.lit(1)).alias("n"), F.min("forecast").alias("lo")).collect()
    assert all(r.n == 24 and r.lo >= 0 for r in per_relay)
