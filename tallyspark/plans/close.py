"""Month close: sync the ledger with the feed, import landed statements, sync again, export the
year and publish the monthly summaries, as one run over shared DataFrames.

Each step writes the years of the ledger that it touches and the next one reads them back, so the
plan of a later step never recomputes an earlier one and a lost executor only repeats the step
it was in. The run returns one row per account and step with the number of rows the step
touched. Running the close again on its own outputs changes nothing: the second sync finds
every row unchanged, the import finds every line already in the ledger, the export finds every
row in the export marks, and the published months equal the recomputed ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import feed as FD
from tallyspark.operators import imports as I
from tallyspark.operators import ledger as L
from tallyspark.operators import reports as R
from tallyspark.plans.common import DEFAULT_YEAR, now_utc, year_window
from tallyspark.plans.feed import sync_rows
from tallyspark.plans.statements import write_import
from tallyspark.sources.state import commit, in_years, without_years, year_of_row
from tallyspark.sources.storage import append_to, write_version
from tallyspark.sources.tables import Tables


def _with_years(ledger: DataFrame, rows: DataFrame, years: list[int], out_dir: str | None) -> DataFrame:
    """``ledger`` with the rows of some years replaced; only these are written."""
    return without_years(ledger, years).unionByName(write_version(rows, "ledger", out_dir)) if years else ledger


def monthly_close(
    spark: SparkSession,
    tables_dir: str,
    year: int = DEFAULT_YEAR,
    default_year: int = DEFAULT_YEAR,
    run_ts: dt.datetime | None = None,
    out_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Close a year up to now and count the rows that each step touched, per account.

    With ``state_dir``, the ledger, the export marks and the published months go on from the last close.
    """
    run_ts = run_ts or now_utc()
    t = Tables(spark, tables_dir, state_dir)
    start, end = year_window(year)

    flat = write_version(FD.flatten_shares(FD.current_expenses(t.feed_expenses), t.account_users), "feed_snapshot", out_dir)
    changes1, rows, years = sync_rows(t.ledger_rows, flat, start, end, run_ts, out_dir)
    ledger1 = _with_years(t.ledger_rows, rows, years, out_dir)

    parsed = write_version(I.parse_lines(t.statement_lines, default_year), "statement_parsed", out_dir)
    results = I.import_results(
        t.statement_lines, ledger1, t.feed_expenses, t.merchant_lookup, t.issuer_categories, t.category_rules,
        t.category_tree, default_year, parsed,
    )
    results = write_import(Tables(spark, tables_dir), t.statement_lines, parsed, results, default_year, out_dir, run_ts)["results"]
    appended = write_version(I.appended_ledger_rows(results, ledger1, run_ts), "ledger", out_dir)
    ledger2 = ledger1.unionByName(appended)
    new_years = [r["year"] for r in appended.select(year_of_row().alias("year")).distinct().collect()]

    changes2, rows, again = sync_rows(ledger2, flat, start, end, run_ts, out_dir)
    ledger3 = _with_years(ledger2, rows, again, out_dir)

    proj = L.export_projection(ledger3, t.account_users, year)
    exported = write_version(L.export_delta(proj, t.export_marks).withColumn("year", F.lit(year)), "export", out_dir, partition_by=["year"])
    marks = L.export_marks_for(exported, run_ts)
    append_to(marks, "export_marks", out_dir)
    ledger4 = _with_years(ledger3, L.mark_written(in_years(ledger3, [year]), exported, year), [year], out_dir)

    summary = write_version(R.monthly_summary(R.analysis_base(ledger4, year)), "monthly_summary", out_dir)
    published = R.upsert_published(t.published_months, summary, year, run_ts)
    others = t.published_months.where(~F.col("year_month").startswith(f"{year}-")).select(*R.PUBLISHED_COLUMNS)
    published = write_version(others.unionByName(published), "published_months", out_dir)
    if state_dir:
        touched_years = sorted({year, *years, *new_years, *again})
        commit(spark, state_dir, {"published_months": published}, {"export_marks": marks}, {"ledger_rows": (ledger4, touched_years)})

    def counted(df: DataFrame, step: str, cond=None) -> DataFrame:
        d = df if cond is None else df.where(cond)
        return d.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("step", F.lit(step))

    touched = F.col("change") != "unchanged"
    steps = [
        counted(changes1, "sync", touched),
        counted(results, "import", F.col("status") == "added"),
        counted(changes2, "resync", touched),
        counted(exported, "export"),
        counted(published.where(F.col("year_month").startswith(f"{year}-")), "publish", F.col("updated_at") == F.lit(run_ts).cast("timestamp")),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out.select("account_id", "step", F.col("rows").cast("bigint").alias("rows"))
