"""The merchant classifier on held-out merchants: merchants are split by a hash of their text,
so every test merchant is unseen in training."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.operators import classifier as K
from tallyspark.sources.tables import Tables


def test_held_out_accuracy_beats_majority_class(spark, small_dir):
    rows = K.training_rows(Tables(spark, small_dir).ledger_rows)
    fold = F.abs(F.xxhash64("text")) % 4
    train, test = rows.where(fold != 0), rows.where(fold == 0)
    model = K.build_pipeline().fit(train)
    scored = K.predict(model, test.withColumnRenamed("text", "merchant"), "merchant")
    hit = (F.concat_ws(K.LABEL_SEPARATOR, "category", "subcategory") == F.col("label_text")).cast("double")
    accuracy = scored.agg(F.avg(hit)).first()[0]
    n = test.count()
    majority = test.groupBy("label_text").count().agg(F.max("count")).first()[0] / n
    assert n > 50
    assert accuracy > majority + 0.2, (accuracy, majority)


def test_probability_is_a_probability(spark, small_dir):
    ledger = Tables(spark, small_dir).ledger_rows
    model = K.train(ledger)
    # Made-up merchant names for the test.
    lines = spark.createDataFrame([("Blue Heron Noodle Bar",), ("Copper Cab Co",), ("",)], "merchant string")
    out = K.predict(model, lines).collect()
    assert all(0.0 <= r.probability <= 1.0 and r.category for r in out)
