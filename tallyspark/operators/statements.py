"""Statement operators: conform raw lines of both bank layouts, filter noise, flag credits,
clean merchant names and derive import ids.

Raw lines arrive as text. Each line is identified by ``(source_file, row_no)``; replayed
copies of a line are identical, so one ``dropDuplicates`` on that key is the only shuffle
before categorisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    MONEY,
    clean_merchant,
    contains_any,
    merchant_slug,
    parse_statement_amount,
    parse_statement_date,
    strip_quotes,
    strip_ws,
)
from tallyspark.functions.money import statement_amount_text
from tallyspark.sources.tables import spread_by

BANKS = ("amex", "bofa")
EXTENSIONS = ("csv", "txt")

# Placeholder texts that mean "no reference" in a statement detail field.
REFERENCE_PLACEHOLDERS = ("", "none", "null", "nan", "n/a")
# Prefixes stripped from a reference, in this order, ignoring case.
REFERENCE_PREFIXES = ("REF:", "REFERENCE:", "TXN:", "TRANS:", "ID:")
# Issuer category values that count as blank.
BLANK_CATEGORIES = ("", "None", "null", "nan")

PAYMENT_PATTERN = r"(?i)\bAUTOPAY\b|PAYMENT\s*-\s*THANK\s+YOU|POINTS\s+FOR\s+AMEX"
CREDIT_EXCLUDE_WORDS = ("payment", "autopay", "thank you", "settle")
CREDIT_REFUND_WORDS = ("refund", "credit", "return", "reversal", "chargeback")


def strict_reference(detail: Column) -> Column:
    """Reference id from a detail field: placeholders dropped, known prefixes stripped,
    letters and digits kept, at least 8 characters."""
    # One anchored pattern strips the prefixes in their order, each with the white space after it.
    prefixes = "".join("(?:" + p.replace(":", "\\:") + r"\s*)?" for p in REFERENCE_PREFIXES)
    d = F.regexp_replace(strip_ws(detail), "(?iU)^" + prefixes, "")
    d = F.regexp_replace(d, r"[^\p{L}\p{N}]", "")
    placeholder = F.lower(strip_ws(detail)).isin(*REFERENCE_PLACEHOLDERS)
    return F.when(detail.isNull() | placeholder | (F.length(d) < 8), None).otherwise(d)


def import_reference(detail: Column) -> Column:
    """Reference used by the import: the whole detail text, trimmed and unquoted; null when
    empty or 'nan'."""
    d = strip_ws(detail)
    return F.when(d.isNull() | (d == "") | (F.lower(d) == "nan"), None).otherwise(strip_quotes(d))


def bank_of(source_file: Column) -> Column:
    return F.lower(F.try_element_at(F.split(source_file, "/"), F.lit(-2)))


def extension_of(source_file: Column) -> Column:
    return F.lower(F.regexp_extract(source_file, r"\.([^./]*)$", 1))


def conform(lines: DataFrame, default_year: int, any_bank: bool = False, distinct: bool = False) -> DataFrame:
    """One typed row per distinct line, with ``reason`` set on rejected lines.

    With ``any_bank``, every bank is accepted and all but amex follow the rules for bofa. ``distinct``
    says that the lines hold no copies.

    Besides the typed columns, ``description_raw``, ``import_ref`` and ``file_ts`` are kept
    for the import.
    """
    d = lines if distinct else spread_by(lines, "source_file", "row_no").dropDuplicates(["source_file", "row_no"])
    bank = bank_of(F.col("source_file"))
    ext = extension_of(F.col("source_file"))
    like_bofa = (bank != "amex") if any_bank else (bank == "bofa")
    unknown = bank.isNull() if any_bank else (~bank.isin(*BANKS) | bank.isNull())
    desc = F.when(like_bofa, F.col("payee")).when(bank == "amex", F.col("description")).otherwise(
        F.coalesce(F.col("description"), F.col("payee"))
    )
    detail = F.when(like_bofa, F.col("reference_number")).when(bank == "amex", F.col("extended_details")).otherwise(
        F.coalesce(F.col("extended_details"), F.col("reference_number"))
    )
    amount = parse_statement_amount(F.col("amount"))
    reason = (
        F.when(unknown, "unknown_bank")
        .when(~ext.isin(*EXTENSIONS), "bad_extension")
        .when(amount.isNull(), "bad_amount")
    )
    return d.select(
        "account_id",
        "source_file",
        "row_no",
        bank.alias("bank"),
        parse_statement_date(F.col("posted_date"), default_year).alias("date"),
        desc.alias("description"),
        detail.alias("detail"),
        "category",
        amount.alias("amount"),
        strict_reference(detail).alias("cc_reference_id"),
        reason.alias("reason"),
        import_reference(detail).alias("import_ref"),
        "file_ts",
    )


CONFORM_COLUMNS = [
    "account_id", "source_file", "row_no", "bank", "date", "description", "detail", "category",
    "amount", "cc_reference_id", "reason",
]


def noise_reason(c: DataFrame) -> Column:
    cat = F.col("category")
    blank_cat = (F.col("bank") == "amex") & (cat.isNull() | cat.isin(*BLANK_CATEGORIES))
    desc = F.col("description")
    return (
        F.when(F.col("date").isNull(), "null_date")
        .when(blank_cat, "blank_category")
        .when(F.coalesce(F.lower(desc).contains("fees & adjustments"), F.lit(False)), "fee")
        .when(F.coalesce(desc.rlike(PAYMENT_PATTERN), F.lit(False)), "payment")
    )


def with_noise(conformed: DataFrame) -> DataFrame:
    """Accepted lines with ``drop_reason`` (null when the line is kept)."""
    acc = conformed.where(F.col("reason").isNull())
    return acc.withColumn("drop_reason", noise_reason(acc))


def flag_credits(kept: DataFrame) -> DataFrame:
    """Credits are negative Amex amounts; likely refunds are credits with refund wording and no
    payment wording. Amounts become absolute; the signed amount stays in ``signed_amount``."""
    is_credit = (F.col("bank") == "amex") & (F.col("amount") < 0)
    text = F.concat(F.lower(F.coalesce(F.col("description"), F.lit(""))), F.lit(" "), F.lower(F.coalesce(F.col("category"), F.lit(""))))
    refundish = ~contains_any(text, CREDIT_EXCLUDE_WORDS) & contains_any(text, CREDIT_REFUND_WORDS)
    return kept.select(
        "*",
        F.coalesce(is_credit, F.lit(False)).alias("is_credit"),
        F.coalesce(is_credit & refundish, F.lit(False)).alias("is_refund"),
    ).withColumnRenamed("amount", "signed_amount").withColumn("amount", F.abs(F.col("signed_amount")).cast(MONEY))


def kept_lines(lines: DataFrame, default_year: int) -> DataFrame:
    """Lines that survive conforming and the noise filter, with credit flags and clean merchant."""
    k = with_noise(conform(lines, default_year)).where(F.col("drop_reason").isNull())
    return flag_credits(k).withColumn("merchant", clean_merchant(F.col("description")))


def position_within(df: DataFrame, group: str, order: str, bucket_size: int = 1 << 16) -> DataFrame:
    """0-based position of each row within its ``group`` by ``order``, without putting a whole
    group into one task.

    Rows are first counted per (group, order bucket); a prefix sum over those small counts
    gives each bucket's offset, and a row_number inside each bucket finishes the position, so
    no window ever holds more than ``bucket_size`` order values of one group.
    """
    b = F.floor(F.col(order) / bucket_size)
    t = df.withColumn("_bucket", b)
    counts = t.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wb), F.lit(0))).drop("_n")
    wr = Window.partitionBy(group, "_bucket").orderBy(order)
    return (
        t.join(offsets, [group, "_bucket"])
        .withColumn("position", (F.col("_off") + F.row_number().over(wr) - 1).cast("bigint"))
        .drop("_bucket", "_off")
    )


def statement_slice(
    kept: DataFrame,
    offset: int = 0,
    limit: int = 0,
    merchant_filter: str | None = None,
    start_date=None,
    end_date=None,
) -> DataFrame:
    """Window of each file's kept lines by position, then merchant text and date filters."""
    p = position_within(kept, "source_file", "row_no")
    p = p.where(F.col("position") >= offset)
    if limit:
        p = p.where(F.col("position") < offset + limit)
    if merchant_filter:
        p = p.where(F.coalesce(F.lower(F.col("description")).contains(merchant_filter.lower()), F.lit(False)))
    if start_date is not None:
        p = p.where(F.col("date") >= F.lit(start_date))
    if end_date is not None:
        p = p.where(F.col("date") <= F.lit(end_date))
    return p.select("source_file", "row_no", "position")


def import_ids(conformed: DataFrame) -> DataFrame:
    """Stable import id: SHA-256 of 'YYYY-MM-DD|cents|slug' for accepted, dated lines."""
    a = conformed.where(F.col("reason").isNull() & F.col("date").isNotNull())
    slug = merchant_slug(clean_merchant(F.col("description")))
    cents = (F.abs(F.col("amount")) * 100).cast("decimal(38,0)").cast("string")
    key = F.concat_ws("|", F.date_format("date", "yyyy-MM-dd"), cents, F.coalesce(slug, F.lit("")))
    return a.select("source_file", "row_no", F.coalesce(slug, F.lit("")).alias("slug"), F.sha2(key, 256).alias("import_id"))


def clean_merchants(lines: DataFrame) -> DataFrame:
    """Clean merchant name for every distinct raw description of both layouts."""
    bank = bank_of(F.col("source_file"))
    raw = F.when(bank == "bofa", F.col("payee")).when(bank == "amex", F.col("description")).otherwise(
        F.coalesce(F.col("description"), F.col("payee"))
    )
    d = lines.select(raw.alias("raw_description")).distinct()
    return d.select("raw_description", clean_merchant(F.col("raw_description")).alias("merchant"))


def late_line_report(conformed: DataFrame, lateness_days: int = 45) -> DataFrame:
    a = conformed.where(F.col("reason").isNull() & F.col("date").isNotNull())
    gap = F.datediff(F.to_date("file_ts"), F.col("date"))
    late = gap > lateness_days
    return a.groupBy("account_id", "bank").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(F.when(late, gap)).cast("int").alias("max_days_late"),
    )


def statement_month_coverage(conformed: DataFrame) -> DataFrame:
    """Months without any line between an account's first and last statement month per bank."""
    a = conformed.where(F.col("reason").isNull() & F.col("date").isNotNull()).select(
        "account_id", "bank", F.trunc("date", "month").alias("m")
    ).distinct()
    span = a.groupBy("account_id", "bank").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    allm = span.select("account_id", "bank", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m"))
    return allm.join(a, ["account_id", "bank", "m"], "left_anti").select(
        "account_id", "bank", F.date_format("m", "yyyy-MM").alias("missing_month")
    )


def line_outcomes(conformed: DataFrame) -> DataFrame:
    """One import outcome per distinct line: reject reason, drop reason, missing reference or kept."""
    c = conformed.withColumn("drop_reason", F.when(F.col("reason").isNull(), noise_reason(conformed)))
    outcome = F.coalesce(
        F.col("reason"), F.col("drop_reason"), F.when(F.col("import_ref").isNull(), F.lit("missing_reference")), F.lit("kept")
    )
    return c.withColumn("outcome", outcome)


def reject_summary(conformed: DataFrame) -> DataFrame:
    return line_outcomes(conformed).groupBy("account_id", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def distinct_merchants_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clean merchants per account (mergeable, no shuffle of values)."""
    bank = bank_of(F.col("source_file"))
    raw = F.when(bank == "bofa", F.col("payee")).when(bank == "amex", F.col("description")).otherwise(
        F.coalesce(F.col("description"), F.col("payee"))
    )
    return lines.groupBy("account_id").agg(F.approx_count_distinct(clean_merchant(raw), rsd).alias("merchants"))


def heavy_hitter_merchants(conformed: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all lines.

    Counts are exact: the per-merchant count is a hash aggregation that combines partially
    in every task, so even a merchant with a third of all lines costs one small row per task.
    """
    m = conformed.select(clean_merchant(F.col("description")).alias("merchant"))
    # The grand total is a single row, so broadcasting it is bounded by construction.
    total = conformed.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
    counts = m.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(F.count(F.lit(1)).alias("lines"))
    j = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return j.where(F.col("lines") >= F.col("n") * share).select("merchant", "lines")


def clean_descriptions(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Readable description per distinct raw description: the lookup's canonical name when the
    clean merchant is a known key (the title-cased key when the entry has no name), else the name
    found in the text."""
    from tallyspark.functions.descriptions import readable_description
    from tallyspark.functions.text import norm_key, python_title

    bank = bank_of(F.col("source_file"))
    raw = F.when(bank == "bofa", F.col("payee")).when(bank == "amex", F.col("description")).otherwise(
        F.coalesce(F.col("description"), F.col("payee"))
    )
    d = lines.select(raw.alias("raw_description")).distinct()
    d = d.withColumn("_key", F.lower(clean_merchant(F.col("raw_description"))))
    names = lookup.select(norm_key(F.col("merchant_key")).alias("_key"), "canonical_name").groupBy("_key").agg(
        F.min("canonical_name").alias("canonical_name"), F.lit(True).alias("_known")
    )
    j = d.join(names, "_key", "left")
    known = F.coalesce(F.col("canonical_name"), python_title(F.col("_key")))
    return j.select(
        "raw_description",
        F.when(F.col("_known"), known).otherwise(readable_description(F.col("raw_description"))).alias("description"),
        F.when(F.col("_known"), "lookup").otherwise("cleaned").alias("source"),
    )
