"""Jobs that go on from what an earlier run left in a state folder."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import close, ledger, statements
from tallyspark.sources.tables import Tables


@pytest.fixture
def state() -> str:
    return tempfile.mkdtemp(prefix="state-")


def test_exports_find_nothing_new_the_second_time(spark, small_dir, state):
    assert ledger.yearly_export(spark, small_dir, state_dir=state).count() > 0
    assert ledger.yearly_export(spark, small_dir, state_dir=state).count() == 0


def test_unwritten_export_leaves_only_rows_without_feed_id(spark, small_dir, state):
    first = ledger.export_unwritten(spark, small_dir, state_dir=state)
    again = ledger.export_unwritten(spark, small_dir, state_dir=state)
    assert first.where("marked").count() > 0
    assert sorted(again.collect()) == sorted(first.where("NOT marked").collect())


@pytest.mark.parametrize("job", [statements.statement_import])
def test_an_imported_line_is_known_to_the_next_import(spark, small_dir, state, job):
    before = Tables(spark, small_dir).ledger_rows.count()
    status = lambda df: {(r.source_file, r.row_no): r.status for r in df.collect()}
    first, again = (status(job(spark, small_dir, state_dir=state)) for _ in range(2))
    added = [line for line, s in first.items() if s == "added"]
    assert added and again == first | {line: "db_exists" for line in added}
    assert Tables(spark, small_dir, state).ledger_rows.count() == before + len(added)


def test_export_rounds_by_hand_and_after_a_stop(spark, small_dir, state):
    """Against a plain loop over the same rows, in one go and stopped half way."""
    t, expected = Tables(spark, small_dir), set()
    known = {(r.account_id, r.kind, r.value) for r in t.export_marks.collect()}
    months = {r.id: r.m for r in t.ledger_rows.select("id", F.date_format("imported_at", "yyyy-MM").alias("m")).collect()}
    rows = ledger.export_projection(spark, small_dir).collect()
    for month in sorted({months[r.ledger_id] for r in rows}):
        keys = {r.ledger_id: {(r.account_id, "id", str(r.feed_id)), (r.account_id, "fingerprint", r.fingerprint)} for r in rows if months[r.ledger_id] <= month}
        new = {i for i, k in keys.items() if not k & known and i not in {x for x, _ in expected}}
        expected |= {(i, month) for i in new}
        known |= {k for i in new for k in keys[i] if k[2] != "None"}
    found = lambda **how: {(r.ledger_id, r["round"]) for r in ledger.monthly_export_rounds(spark, small_dir, state_dir=state, **how).collect()}
    middle = sorted(m for _, m in expected)[len(expected) // 2]
    first = found(last_round=middle)
    assert first == {x for x in expected if x[1] <= middle}
    assert first | found() == expected
    assert found() == set()


def test_second_close_imports_and_exports_nothing(spark, small_dir, state):
    steps = [{r.step: r.n for r in close.monthly_close(spark, small_dir, state_dir=state).groupBy("step").agg(F.sum("rows").alias("n")).collect()} for _ in range(2)]
    assert steps[0]["import"] > 0 and steps[0]["export"] > 0
    assert "import" not in steps[1] and "export" not in steps[1]


def test_a_rejected_candidate_makes_no_duplicate(spark, small_dir, state):
    rows = Tables(spark, small_dir).ledger_rows.limit(3)
    batch = rows.withColumn("id", F.monotonically_increasing_id() + 10**15).withColumn("feed_id", F.lit(10**15))
    least = batch.agg(F.min("id")).first()[0]
    batch = batch.withColumn("merchant", F.when(F.col("id") > least, "shop"))
    batch = spark.createDataFrame(batch.collect(), batch.schema)
    outcomes = ledger.append_ledger_rows(spark, small_dir, batch, state_dir=state).orderBy("id").collect()
    assert [r["outcome"] for r in outcomes] == ["rejected_missing", "appended", "rejected_duplicate"]
    assert Tables(spark, small_dir, state).ledger_rows.where(F.col("feed_id") == 10**15).count() == 1


def test_all_tasks_share_in_writing_the_exports_of_accounts(spark, tmp_path):
    rows = spark.range(40).select(F.col("id").alias("account_id"), F.lit("x").alias("description")).coalesce(1)
    path = ledger.write_per_account(rows, 2025, str(tmp_path))
    written = spark.read.parquet(path).select("account_id", "year", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).collect()
    assert sorted((r.account_id, r.year) for r in written) == [(i, 2025) for i in range(40)]
    assert len({r.task for r in written}) > 1
