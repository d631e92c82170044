"""Expense-feed operators: current snapshot, share flattening and ledger rows from the feed.

The feed lands as pages of expense versions. The current version of an expense is chosen
with ``max_by(struct, updated_at)`` in an aggregation, which combines partially before the
shuffle, so an expense with many versions never forms one large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    MONEY,
    encode_notes,
    norm_ref,
    parse_feed_date,
    parse_lenient_amount,
    parse_strict_decimal,
    refund_text,
    strip_ws,
)

FEED_COLUMNS = ["id", "account_id", "date", "description", "cost", "details", "category", "deleted_at", "updated_at", "users"]


def latest_versions(feed: DataFrame) -> DataFrame:
    """The version with the greatest ``updated_at`` per expense id (exact copies count once).

    Leave out columns that aren't needed, above all ``users``: whole versions are shuffled."""
    cols = [c for c in FEED_COLUMNS if c != "id" and c in feed.columns]
    latest = feed.groupBy("id").agg(F.max_by(F.struct(*cols), "updated_at").alias("v"))
    return latest.select("id", *[F.col("v." + c).alias(c) for c in cols])


def is_deleted(deleted_at: Column) -> Column:
    return F.coalesce(strip_ws(deleted_at) != "", F.lit(False))


def current_expenses(feed: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Current, live expenses with typed date and cost; the raw share list is kept in ``users``."""
    cur = latest_versions(feed).where(~is_deleted(F.col("deleted_at")))
    cur = cur.select(
        "id",
        "account_id",
        parse_feed_date(F.col("date")).alias("date"),
        "description",
        parse_strict_decimal(F.col("cost")).alias("cost"),
        F.coalesce(F.col("details"), F.lit("")).alias("details"),
        *[c for c in ("category", "updated_at", "users") if c in feed.columns],
    )
    if start is not None:
        cur = cur.where(F.col("date") >= F.lit(start))
    if end is not None:
        cur = cur.where(F.col("date") <= F.lit(end))
    return cur


def expense_feed_scan(feed: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One current, live row per expense dated in [start, end]."""
    return current_expenses(feed.drop("users"), start, end)


def feed_is_refund(cost: Column, description: Column) -> Column:
    return F.coalesce(cost < 0, F.lit(False)) | refund_text(description)


def flatten_shares(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add my paid / owed / net, sorted participant names, refund flag and split type.

    Works on the share array with higher-order functions inside each row, so nothing is
    exploded and no shuffle is needed beyond the join to the (one row per account) users table.
    """
    acc = accounts.select("account_id", "my_user_id", "self_user_id", "partner_user_id")
    df = current.join(acc, "account_id", "left")
    named = F.transform(
        "users",
        lambda u, i: F.struct(
            F.lower(F.coalesce(u["first_name"], u["user_id"].cast("string"))).alias("k"),
            i.alias("i"),
            F.coalesce(u["first_name"], u["user_id"].cast("string")).alias("n"),
        ),
    )
    names = F.array_join(F.transform(F.array_sort(named), lambda s: s["n"]), ", ")
    mine = F.filter("users", lambda u: u["user_id"] == F.col("my_user_id"))
    my_paid = F.coalesce(F.abs(parse_lenient_amount(mine[0]["paid"])), F.lit(0).cast(MONEY)).cast(MONEY)
    my_paid = F.when(F.size(mine) > 0, my_paid).otherwise(F.lit(0).cast(MONEY))
    my_owed = F.when(F.size(mine) > 0, F.abs(parse_lenient_amount(mine[0]["owed"]))).otherwise(F.lit(0).cast(MONEY)).cast(MONEY)
    refund = feed_is_refund(F.col("cost"), F.col("description"))
    net = F.when(refund, my_owed - my_paid).otherwise(my_paid - my_owed).cast(MONEY)
    ids = F.array_sort(F.array_distinct(F.transform("users", lambda u: u["user_id"])))
    pair = F.array_sort(F.array(F.col("my_user_id"), F.col("partner_user_id")))
    others_active = F.exists(
        "users",
        lambda u: (~u["user_id"].eqNullSafe(F.col("my_user_id")))
        & ((parse_lenient_amount(u["paid"]) > 0) | (parse_lenient_amount(u["owed"]) > 0)),
    )
    split_type = (
        F.when(F.exists("users", lambda u: u["user_id"] == F.col("self_user_id")), "self")
        .when(ids == pair, "partner")
        .when(others_active, "split")
        .otherwise("self")
    )
    return df.select(
        *current.columns,
        names.alias("participant_names"),
        my_paid.alias("my_paid"),
        my_owed.alias("my_owed"),
        net.alias("my_net"),
        refund.alias("is_refund"),
        split_type.alias("split_type"),
    )


FLATTEN_COLUMNS = ["id", "account_id", "participant_names", "my_paid", "my_owed", "my_net", "is_refund", "split_type"]


def raw_description(description: Column, details: Column) -> Column:
    """description + ' | ' + details with leading and trailing spaces and '|' removed."""
    joined = F.concat(F.coalesce(description, F.lit("")), F.lit(" | "), F.coalesce(details, F.lit("")))
    return F.regexp_replace(joined, r"^[ |]+|[ |]+$", "")


def feed_reference(details: Column) -> Column:
    """Reference carried by a feed expense: details trimmed and unquoted, when over 5 characters."""
    r = norm_ref(details)
    return F.when(F.length(r) > 5, r)


def expense_to_ledger(flat: DataFrame, *more: Column) -> DataFrame:
    """The ledger row a current feed expense becomes when the sync inserts it, and ``more`` columns of ``flat``."""
    return flat.select(
        F.col("id").alias("feed_id"),
        "account_id",
        "date",
        F.col("description").alias("merchant"),
        F.col("description").alias("description"),
        raw_description(F.col("description"), F.col("details")).alias("raw_description"),
        F.col("my_net").alias("amount"),
        F.col("cost").alias("raw_amount"),
        F.lit("feed").alias("source"),
        F.coalesce(F.col("category"), F.lit("Uncategorized")).alias("category"),
        F.coalesce(F.col("cost") < 0, F.lit(False)).alias("is_refund"),
        (F.col("split_type") != "self").alias("is_shared"),
        feed_reference(F.col("details")).alias("cc_reference_id"),
        F.lit("USD").alias("currency"),
        "my_paid",
        "my_owed",
        "participant_names",
        "split_type",
        encode_notes(F.col("my_paid"), F.col("my_owed"), F.col("participant_names"), F.coalesce(F.col("cost") < 0, F.lit(False))).alias("notes"),
        F.col("updated_at").alias("feed_updated_at"),
        *more,
    )


EXPENSE_TO_LEDGER_COLUMNS = [
    "feed_id", "account_id", "date", "merchant", "raw_description", "amount", "raw_amount", "source",
    "category", "is_refund", "is_shared", "cc_reference_id", "currency", "my_paid", "my_owed", "split_type",
]


def feed_balances(flat: DataFrame) -> DataFrame:
    """Per account and year: refund-signed paid and owed, balance, expense and shared counts."""
    sign = F.when(F.col("is_refund"), F.lit(-1)).otherwise(F.lit(1))
    return flat.groupBy("account_id", F.year("date").alias("year")).agg(
        F.sum(F.col("my_paid") * sign).cast(MONEY).alias("paid"),
        F.sum(F.col("my_owed") * sign).cast(MONEY).alias("owed"),
        F.sum((F.col("my_paid") - F.col("my_owed")) * sign).cast(MONEY).alias("balance"),
        F.count(F.lit(1)).alias("expenses"),
        F.count(F.when(F.col("split_type") != "self", 1)).alias("shared"),
    )


def share_issues(feed: DataFrame) -> DataFrame:
    """Validation issues of every landed feed version (exact copies once), in a fixed order."""
    v = feed.dropDuplicates(["id", "updated_at"])
    cost = parse_strict_decimal(F.col("cost"))

    def bad(t: Column) -> Column:
        return t.isNull() | (strip_ws(t) == "") | parse_strict_decimal(t).isNull()

    def abs_sum(field: str) -> Column:
        vals = F.transform("users", lambda u: F.coalesce(F.abs(parse_strict_decimal(u[field])), F.lit(0).cast(MONEY)))
        return F.aggregate(vals, F.lit(0).cast("decimal(38,2)"), lambda a, x: a + x)

    issues = F.array_compact(
        F.array(
            F.when(parse_feed_date(F.col("date")).isNull(), "bad_date"),
            F.when(cost.isNull(), "bad_cost"),
            F.when(F.exists("users", lambda u: bad(u["paid"]) | bad(u["owed"])), "bad_share"),
            F.when(cost.isNotNull() & (F.abs(abs_sum("paid") - F.abs(cost)) > 0.01), "paid_mismatch"),
            F.when(cost.isNotNull() & (F.abs(abs_sum("owed") - F.abs(cost)) > 0.01), "owed_mismatch"),
            F.when(F.coalesce(F.size("users"), F.lit(0)) <= 0, "no_users"),
        )
    )
    return v.withColumn("issues", issues)


def link_postings_to_feed(ledger: DataFrame, current: DataFrame) -> DataFrame:
    """Ledger rows posted to the feed but not linked yet, matched to the feed expense with their
    reference and the same refund flag; each expense links to at most one ledger row."""
    linked_ids = ledger.where(F.col("feed_id").isNotNull()).select(F.col("feed_id").alias("id"))
    targets = current.join(linked_ids, "id", "left_anti").select(
        F.col("id").alias("feed_id"),
        "account_id",
        norm_ref(F.col("details")).alias("ref"),
        feed_is_refund(F.col("cost"), F.col("description")).alias("refund"),
        "updated_at",
    )
    cands = ledger.where(F.col("feed_id").isNull() & F.col("cc_reference_id").isNotNull()).select(
        F.col("id").alias("ledger_id"),
        "account_id",
        norm_ref(F.col("cc_reference_id")).alias("ref"),
        F.coalesce(F.col("is_refund"), F.lit(False)).alias("refund"),
    )
    # Every ledger row of a key would pick the same expense (earliest update, then smallest id),
    # so the expenses are reduced to that one per key before the join: a reference repeated on
    # many rows never pairs every ledger row with every expense.
    keys = ["account_id", "ref", "refund"]
    best = targets.groupBy(*keys).agg(F.min(F.struct("updated_at", "feed_id")).alias("b"))
    m = cands.join(best, keys).select("ledger_id", "account_id", F.col("b.feed_id").alias("feed_id"))
    return m.groupBy("account_id", "feed_id").agg(F.min("ledger_id").alias("ledger_id")).select("ledger_id", "account_id", "feed_id")


def expense_history(feed: DataFrame) -> DataFrame:
    """Every version of each expense with the time it was valid and what changed from the one before."""
    versions = feed.dropDuplicates(["id", "updated_at"]).withColumn("deleted", is_deleted(F.col("deleted_at")))
    compared = ["category", "cost", "date", "description", "details", "users"]
    by_time = Window.partitionBy("id").orderBy("updated_at")
    before = F.lag(F.struct("deleted", *compared)).over(by_time)
    v = versions.withColumns({"before": before, "valid_to": F.lead("updated_at").over(by_time)})
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in compared]))
    v = v.withColumn("changed_fields", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    change = (
        F.when(F.col("before").isNull(), "created")
        .when(F.col("deleted") & ~F.col("before.deleted"), "deleted")
        .when(~F.col("deleted") & F.col("before.deleted"), "restored")
        .when(F.size("changed_fields") > 0, "edited")
        .otherwise("unchanged")
    )
    return v.select("id", "account_id", F.col("updated_at").alias("valid_from"), "valid_to", "deleted", change.alias("change"), "changed_fields")


def friend_balances(current: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and other participant: what they owe me, what I owe them, and the balance.

    Each user of an expense owes their share to those who paid, in proportion to what they paid.
    """
    read = lambda text: F.coalesce(F.abs(parse_lenient_amount(text)), F.lit(0)).cast("double")
    shares = F.transform("users", lambda u: F.struct(u["user_id"].alias("user"), read(u["paid"]).alias("paid"), read(u["owed"]).alias("owed")))
    total = lambda list_, field: F.aggregate(list_, F.lit(0.0), lambda sum_, s: sum_ + s[field])
    of = lambda user, field: total(F.filter("shares", lambda s: s["user"] == user), field)
    e = current.join(accounts.select("account_id", "my_user_id", "self_user_id"), "account_id").withColumn("shares", shares)
    e = e.withColumns({"all_paid": total(F.col("shares"), "paid"), "i_paid": of(F.col("my_user_id"), "paid"), "i_owed": of(F.col("my_user_id"), "owed")})
    e = e.where("all_paid > 0").withColumn("user_id", F.explode(F.array_distinct(F.transform("shares", lambda s: s["user"]))))
    e = e.where("user_id <> my_user_id AND NOT user_id <=> self_user_id")
    e = e.withColumns({"lent": of(F.col("user_id"), "owed") * F.col("i_paid"), "borrowed": F.col("i_owed") * of(F.col("user_id"), "paid")})
    e = e.where("lent <> 0 OR borrowed <> 0").withColumn("sign", F.when(feed_is_refund(F.col("cost"), F.col("description")), -1).otherwise(1))
    # Twelve digits add up exactly in any order; thirds of a cent that make a whole are mended before the last rounding.
    summed = lambda c: F.round(F.round(F.sum((F.col(c) / F.col("all_paid") * F.col("sign")).cast("decimal(28,12)")), 8), 2).cast(MONEY)
    out = e.groupBy("account_id", "user_id").agg(summed("lent").alias("lent"), summed("borrowed").alias("borrowed"), F.count(F.lit(1)).alias("expenses"))
    return out.select("account_id", "user_id", "lent", "borrowed", (F.col("lent") - F.col("borrowed")).cast(MONEY).alias("balance"), "expenses")
