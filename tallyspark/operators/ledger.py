"""Ledger operators: statistics, flags, share notes, patches, appends, schema evolution,
refund postings and the export projection.

The ledger is never updated in place: every operator returns a new table, and the jobs
write it as a new version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, TimestampType

from tallyspark.functions import (
    norm_ref,
    MONEY,
    analysis_drop,
    broad_drop,
    decode_names,
    decode_owed,
    decode_paid,
    encode_notes,
    export_drop,
    fingerprint,
    norm_key,
    refund_text,
    strip_ws,
)


def ledger_stats(ledger: DataFrame) -> DataFrame:
    """Counts per account and source plus an 'ALL' row per account (deleted rows included)."""
    r = ledger.rollup("account_id", "source").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("written"), 1)).alias("written_rows"),
        F.count(F.when(~F.coalesce(F.col("written"), F.lit(False)), 1)).alias("unwritten_rows"),
        F.count("feed_id").alias("feed_linked"),
        F.count("deleted_at").alias("deleted_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.grouping("account_id").alias("ga"),
        F.grouping("source").alias("gs"),
    )
    r = r.where(F.col("ga") == 0).withColumn("source", F.when(F.col("gs") == 1, F.lit("ALL")).otherwise(F.col("source")))
    return r.drop("ga", "gs")


def settlement_flags(ledger: DataFrame) -> DataFrame:
    d, c, s = F.col("description"), F.col("category"), F.col("subcategory")
    return ledger.select("id", export_drop(d, c, s).alias("export_drop"), analysis_drop(d, c, s).alias("analysis_drop"), broad_drop(d).alias("broad_drop"))


def decode_share_notes(ledger: DataFrame) -> DataFrame:
    n = F.col("notes")
    return ledger.where(n.isNotNull()).select("id", decode_paid(n).alias("paid"), decode_owed(n).alias("owed"), decode_names(n).alias("names"))


def encode_share_notes(ledger: DataFrame) -> DataFrame:
    r = ledger.where(F.col("feed_id").isNotNull() & F.col("my_paid").isNotNull() & F.col("my_owed").isNotNull())
    return r.select(
        "id",
        encode_notes(F.col("my_paid"), F.col("my_owed"), F.col("participant_names"), F.coalesce(F.col("is_refund"), F.lit(False))).alias("notes"),
    )


def refund_rate_by_merchant(ledger: DataFrame) -> DataFrame:
    live = ledger.where(F.col("deleted_at").isNull())
    ref = F.coalesce(F.col("is_refund"), F.lit(False))
    a = live.groupBy(norm_key(F.col("merchant")).alias("merchant_key")).agg(
        F.count(F.when(~ref, 1)).alias("charges"),
        F.count(F.when(ref, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(~ref, F.abs("amount"))), F.lit(0)).cast(MONEY).alias("charged"),
        F.coalesce(F.sum(F.when(ref, F.abs("amount"))), F.lit(0)).cast(MONEY).alias("refunded"),
    )
    return a.withColumn("refund_rate", F.when(F.col("charges") > 0, F.col("refunds") / F.col("charges")).cast(DoubleType()))


def learn_merchant_lookup(ledger: DataFrame, min_votes: int = 2) -> DataFrame:
    """Most frequent (category, subcategory) per merchant key and its share of the votes.

    Votes are counted per (key, pair) first, so a merchant with a third of all rows is
    reduced to one row per pair per task before any shuffle.
    """
    votes = ledger.where(
        F.col("deleted_at").isNull() & F.col("category").isNotNull() & F.col("subcategory").isNotNull() & (F.col("subcategory") != "General")
    )
    pairs = votes.groupBy(norm_key(F.col("merchant")).alias("merchant_key"), "category", "subcategory").agg(F.count(F.lit(1)).alias("n"))
    best = pairs.groupBy("merchant_key").agg(
        F.sum("n").alias("count"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("category"), F.col("subcategory"))).alias("top"),
    )
    best = best.where(F.col("count") >= min_votes)
    return best.select(
        "merchant_key",
        F.col("top.category").alias("category"),
        F.col("top.subcategory").alias("subcategory"),
        F.col("count").cast("bigint").alias("count"),
        (-F.col("top.neg")).cast("bigint").alias("primary_count"),
        ((-F.col("top.neg")) / F.col("count")).cast(DoubleType()).alias("confidence"),
    )


PATCH_FIELDS = ["amount", "description", "date", "category", "subcategory", "feed_id"]


def ledger_patch(ledger: DataFrame, patches: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Apply sparse patches by id; later patches (by ``patch_seq``) win field by field.

    ``patches`` has id, patch_seq and nullable amount, description, date, category,
    subcategory, feed_id and deleted. Patch ids missing from the ledger are ignored.
    """
    # Fold all patches of one id into one row: the last non-null value of each field.
    agg = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("patch_seq"))).alias("p_" + f) for f in PATCH_FIELDS]
    agg.append(F.max_by(F.col("deleted"), F.when(F.col("deleted").isNotNull(), F.col("patch_seq"))).alias("p_deleted"))
    folded = patches.groupBy("id").agg(*agg)
    j = ledger.join(folded, "id", "left")
    any_set = F.lit(False)
    for f in PATCH_FIELDS + ["deleted"]:
        any_set = any_set | F.col("p_" + f).isNotNull()
    ts = F.lit(run_ts).cast(TimestampType())
    cols = []
    for c in ledger.columns:
        t = ledger.schema[c].dataType
        if c in PATCH_FIELDS:
            cols.append(F.coalesce(F.col("p_" + c).cast(t), F.col(c)).alias(c))
        elif c == "is_shared":
            cols.append(F.when(F.col("p_feed_id").isNotNull(), F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "deleted_at":
            cols.append(F.when(F.coalesce(F.col("p_deleted"), F.lit(False)), ts).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(any_set, ts).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


REQUIRED = ["date", "merchant", "amount", "source", "imported_at"]


def ledger_append(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Outcome per candidate row: rejected_missing, rejected_duplicate or appended.

    Appended rows get their defaults; the column ``row`` carries the completed ledger row.
    """
    missing = None
    for c in reversed(REQUIRED):
        missing = F.when(F.col(c).isNull(), F.lit(c)) if missing is None else F.when(F.col(c).isNull(), F.lit(c)).otherwise(missing)
    existing = ledger.where(F.col("feed_id").isNotNull()).select("feed_id").distinct().withColumn("_in_ledger", F.lit(True))
    b = batch.withColumn("_missing", missing)
    # Candidates without feed id can't be duplicates and stay out of the joins.
    unlinked = b.where("feed_id IS NULL")
    b = b.where("feed_id IS NOT NULL").join(existing, "feed_id", "left")
    # The first row of the batch, by id, that can be appended with a feed id makes the others its duplicates.
    firsts = b.where(F.col("_missing").isNull()).groupBy("feed_id").agg(F.min("id").alias("_first_id"))
    b = b.join(firsts, "feed_id", "left").unionByName(unlinked, allowMissingColumns=True)
    dup = F.col("feed_id").isNotNull() & (F.coalesce(F.col("_in_ledger"), F.lit(False)) | (F.col("id") != F.col("_first_id")))
    outcome = F.when(F.col("_missing").isNotNull(), "rejected_missing").when(dup, "rejected_duplicate").otherwise("appended")
    reason = F.when(F.col("_missing").isNotNull(), F.concat(F.lit("missing "), F.col("_missing"))).when(dup, F.lit("duplicate feed_id"))
    return b.withColumn("outcome", outcome).withColumn("reason", reason).drop("_missing", "_in_ledger", "_first_id")


def with_append_defaults(rows: DataFrame) -> DataFrame:
    d = {
        "is_refund": F.coalesce(F.col("is_refund"), F.lit(False)),
        "is_shared": F.coalesce(F.col("is_shared"), F.lit(False)),
        "written": F.coalesce(F.col("written"), F.lit(False)),
        "currency": F.coalesce(F.col("currency"), F.lit("USD")),
    }
    return rows.withColumns(d)


REFUND_COLUMNS = [
    ("cc_reference_id", StringType(), None),
    ("refund_for_txn_id", LongType(), None),
    ("refund_for_feed_id", LongType(), None),
    ("refund_created_at", TimestampType(), None),
    ("reconciliation_status", StringType(), "pending"),
    ("refund_match_method", StringType(), None),
    ("is_partial_refund", BooleanType(), False),
    ("refund_percentage", DoubleType(), None),
]


def ledger_schema_evolve(ledger: DataFrame) -> DataFrame:
    """Add the refund-tracking columns that are missing; present columns keep their values."""
    add = {name: F.lit(default).cast(t) for name, t, default in REFUND_COLUMNS if name not in ledger.columns}
    return ledger.withColumns(add) if add else ledger


def credit_details(ledger_id: Column, reference: Column) -> Column:
    """Reference of a refund posting; without one, 'CREDIT_' plus 16 hex digits stable per row."""
    return F.coalesce(reference, F.concat(F.lit("CREDIT_"), F.substring(F.sha2(F.concat(F.lit("credit:"), ledger_id.cast("string")), 256), 1, 16)))


def refund_postings_for(refunds: DataFrame, accounts: DataFrame) -> DataFrame:
    """Two reversed legs per refund: I pay abs(amount), the self user owes it."""
    a = refunds.join(accounts.select("account_id", "my_user_id", "self_user_id"), "account_id", "left")
    zero = F.lit(0).cast(MONEY)
    amt = F.abs(F.col("amount")).cast(MONEY)
    legs = F.array(
        F.struct(F.lit("me").alias("leg"), F.col("my_user_id").alias("user_id"), amt.alias("paid"), zero.alias("owed")),
        F.struct(F.lit("self").alias("leg"), F.col("self_user_id").alias("user_id"), zero.alias("paid"), amt.alias("owed")),
    )
    return a.select(
        F.col("id").alias("ledger_id"),
        "account_id",
        F.inline(legs),
        "date",
        F.coalesce(F.col("description"), F.col("merchant")).alias("description"),
        credit_details(F.col("id"), F.col("cc_reference_id")).alias("details"),
    )


def pending_refunds(ledger: DataFrame, year: int | None = None) -> DataFrame:
    r = ledger.where(F.coalesce(F.col("is_refund"), F.lit(False)) & F.col("deleted_at").isNull() & F.col("feed_id").isNull())
    if year is not None:
        r = r.where(F.col("date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    return r


def export_projection(ledger: DataFrame, accounts: DataFrame, year: int) -> DataFrame:
    """A year's live, participating, non-settlement rows in the published export layout."""
    r = ledger.where(F.col("date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))) & F.col("deleted_at").isNull())
    r = r.join(accounts.select("account_id", strip_ws(F.col("my_name")).alias("_me")), "account_id", "left")
    names = F.coalesce(F.col("participant_names"), decode_names(F.col("notes")))
    parts = F.transform(F.split(names, ","), lambda x: strip_ws(x))
    r = r.where(F.coalesce(F.array_contains(parts, F.col("_me")), F.lit(False)))
    d = F.lower(strip_ws(F.col("description")))
    settle = (d == "settle all balances") | (d.rlike(r"\bpayment\b") & (F.lower(strip_ws(F.col("category"))) == "general"))
    r = r.where(~F.coalesce(settle, F.lit(False)))
    amount = F.when(F.col("raw_amount").isNotNull() & (F.col("raw_amount") != 0), F.abs("raw_amount")).otherwise(F.abs("amount")).cast(MONEY)
    paid = F.coalesce(F.col("my_paid"), decode_paid(F.col("notes")))
    owed = F.coalesce(F.col("my_owed"), decode_owed(F.col("notes")))
    r = r.withColumn("_amt", amount).withColumn("_paid", paid).withColumn("_owed", owed)
    half = ((F.col("_amt") * 100 + 1) / 2).cast("bigint")  # cents, half rounded up
    both_zero = (F.col("_paid") == 0) & (F.col("_owed") == 0)
    fill = F.when(F.coalesce(F.col("is_shared"), F.lit(False)), (half / 100).cast(MONEY)).otherwise(F.col("_amt"))
    # Both shares are replaced from the same test, taken before either changes.
    r = r.withColumns({
        "_paid": F.when(both_zero, fill).otherwise(F.col("_paid")).cast(MONEY),
        "_owed": F.when(both_zero, fill).otherwise(F.col("_owed")).cast(MONEY),
    })
    refund = F.coalesce(F.col("is_refund"), F.lit(False)) | refund_text(F.coalesce(F.col("description"), F.col("merchant")))
    sign = F.when(refund, F.lit(-1)).otherwise(F.lit(1))
    amt = (F.col("_amt") * sign).cast(MONEY)
    p = (F.abs(F.col("_paid")) * sign).cast(MONEY)
    o = (F.abs(F.col("_owed")) * sign).cast(MONEY)
    return r.select(
        "account_id",
        F.col("id").alias("ledger_id"),
        "feed_id",
        "date",
        amt.alias("amount"),
        F.coalesce(F.col("category"), F.lit("Uncategorized")).alias("category"),
        "description",
        F.col("cc_reference_id").alias("details"),
        F.coalesce(F.col("split_type"), F.lit("self")).alias("split_type"),
        names.alias("participant_names"),
        p.alias("my_paid"),
        o.alias("my_owed"),
        (p - o).cast(MONEY).alias("my_net"),
        fingerprint(F.col("date"), amt, F.col("description")).alias("fingerprint"),
    )


def export_delta(projection: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows whose feed id or fingerprint was not exported before for the account.

    Two chained anti-joins (one per kind of mark) keep both joins on equality keys.
    """
    ids = marks.where(F.col("kind") == "id").select("account_id", F.col("value").alias("_fid")).distinct()
    fps = marks.where(F.col("kind") == "fingerprint").select("account_id", F.col("value").alias("fingerprint")).distinct()
    p = projection.withColumn("_fid", F.col("feed_id").cast("string"))
    p = p.join(ids, ["account_id", "_fid"], "left_anti").join(fps, ["account_id", "fingerprint"], "left_anti")
    return p.drop("_fid")


def export_marks_for(exported: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """New export-state rows: the exported feed ids and fingerprints."""
    ts = F.lit(run_ts).cast(TimestampType())
    ids = exported.where(F.col("feed_id").isNotNull()).select("account_id", F.lit("id").alias("kind"), F.col("feed_id").cast("string").alias("value"))
    fps = exported.select("account_id", F.lit("fingerprint").alias("kind"), F.col("fingerprint").alias("value"))
    return ids.unionByName(fps).withColumn("exported_at", ts)


def ledger_select(
    ledger: DataFrame,
    source: str | None = None,
    start_date: dt.date | None = None,
    end_date: dt.date | None = None,
    keys: DataFrame | None = None,
    include_deleted: bool = False,
) -> DataFrame:
    """Ledger rows that meet all given conditions, unchanged.

    ``keys`` has account_id, kind (id, feed_id or reference) and value as text; one key of its account
    is enough for a row. Deleted rows are left out only when a date is given.
    """
    rows = ledger
    if source is not None:
        rows = rows.where(F.col("source") == source)
    if start_date is not None:
        rows = rows.where(F.col("date") >= F.lit(start_date))
    if end_date is not None:
        rows = rows.where(F.col("date") <= F.lit(end_date))
    if (start_date is not None or end_date is not None) and not include_deleted:
        rows = rows.where(F.col("deleted_at").isNull())
    if keys is None:
        return rows
    own = {"id": F.col("id").cast("string"), "feed_id": F.col("feed_id").cast("string"), "reference": norm_ref(F.col("cc_reference_id"))}
    held = rows.select("id", "account_id", F.explode(F.create_map(*[x for kind, value in own.items() for x in (F.lit(kind), value)])).alias("kind", "value"))
    wanted = keys.select("account_id", "kind", F.when(F.col("kind") == "reference", norm_ref(F.col("value"))).otherwise(F.col("value")).alias("value"))
    met = held.where("value IS NOT NULL").join(wanted, ["account_id", "kind", "value"], "left_semi").select("id").distinct()
    return rows.join(met, "id", "left_semi")


def mark_written(ledger: DataFrame, exported: DataFrame, year: int) -> DataFrame:
    """Set written and export_year on exported rows that have a feed id."""
    done = exported.where(F.col("feed_id").isNotNull()).select(F.col("ledger_id").alias("id")).distinct().withColumn("_done", F.lit(True))
    j = ledger.join(done, "id", "left")
    hit = F.coalesce(F.col("_done"), F.lit(False))
    cols = []
    for c in ledger.columns:
        if c == "written":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "export_year":
            cols.append(F.when(hit, F.lit(year)).otherwise(F.col(c)).cast(ledger.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def with_reconciliation(ledger: DataFrame, recon: DataFrame) -> DataFrame:
    """Write refund status columns from a reconciliation back onto the ledger rows."""
    lg = ledger_schema_evolve(ledger)
    r = recon.select(
        F.col("refund_id").alias("id"),
        F.col("original_id").alias("_orig"),
        F.col("status").alias("_status"),
        F.col("method").alias("_method"),
        F.col("is_partial_refund").alias("_partial"),
        F.col("refund_percentage").cast(DoubleType()).alias("_pct"),
    )
    j = lg.join(r, "id", "left")
    hit = F.col("_status").isNotNull()
    sets = {
        "refund_for_txn_id": F.col("_orig"),
        "reconciliation_status": F.col("_status"),
        "refund_match_method": F.col("_method"),
        "is_partial_refund": F.coalesce(F.col("_partial"), F.lit(False)),
        "refund_percentage": F.col("_pct"),
    }
    cols = []
    for c in lg.columns:
        if c in sets:
            cols.append(F.when(hit, sets[c]).otherwise(F.col(c)).cast(lg.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)

