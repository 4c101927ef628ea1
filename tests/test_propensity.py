"""The cancellation model on held-out bookings."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lodgeline.plans import propensity
from lodgeline.sources.tables import EXTRACT_SCHEMA, read_bookings
from tests.conftest import table_root


def test_learns_a_planted_signal(spark):
    # Made-up bookings: non-refundable deposits and long lead times cancel far more often.
    rows = []
    for i in range(3000):
        deposit = ["No Deposit", "Non Refund", "Refundable"][i % 3]
        lead = (i * 37) % 400
        cancelled = 1 if (deposit == "Non Refund" and i % 10 < 9) or (lead > 300 and i % 10 < 6) else int(i % 10 == 0)
        values = {"src_file": "f", "src_line": i + 2, "hotel": "H", "is_canceled": cancelled, "lead_time": lead,
                  "arrival_date_month": "May", "deposit_type": deposit, "adults": 2, "children": "0", "babies": "0"}
        rows.append(tuple(values.get(c.name) for c in EXTRACT_SCHEMA.fields))
    feats = propensity.booking_features(spark.createDataFrame(rows, EXTRACT_SCHEMA))
    train, test = feats.randomSplit([0.8, 0.2], seed=3)
    model = propensity.fit_cancellation_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.85


def test_calibrated_on_held_out_bookings(spark):
    feats = propensity.booking_features(read_bookings(spark, table_root("sf0.01"))).where(F.col("label").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=11)
    model = propensity.fit_cancellation_model(train)
    scored = propensity.score_bookings(model, test).collect()
    rate = sum(r.is_cancelled for r in scored) / len(scored)
    mean_p = sum(r.cancel_probability for r in scored) / len(scored)
    assert abs(mean_p - rate) < 0.03
    eps = 1e-9
    log_loss = -sum(math.log(max(eps, r.cancel_probability if r.is_cancelled else 1 - r.cancel_probability))
                    for r in scored) / len(scored)
    base = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert log_loss <= base * 1.02


def test_scores_every_booking_once(spark):
    root = table_root("sf0.001")
    out = propensity.cancellation_propensity(spark, root)
    n = read_bookings(spark, root).select("src_file", "src_line").distinct().count()
    assert out.count() == n
    assert out.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count() == 0
