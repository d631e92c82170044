"""Categorisation: taxonomy resolution, merchant lookup, issuer labels, regex rules, keywords.

The dimensions (taxonomy, lookup, issuer map, rules, keywords) are small and fixed, so they
are resolved once and joined to the statement lines; Spark broadcasts them when its own size
check (``spark.sql.autoBroadcastJoinThreshold``) allows and shuffles otherwise. Keywords, which
grow with the merchants known, are joined and never collected.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import norm_key, strip_ws

# Parents tried, in this order, for lookup entries that name only a leaf.
LEAF_ONLY_PARENTS = ("Food and drink", "Transportation", "Home")
DEFAULT_PARENT, DEFAULT_LEAF = "Uncategorized", "General"
# Characters of a keyword's anchor, by which it meets the descriptions that may hold it.
ANCHOR_CHARS = 4

CAT_FIELDS = ["category_id", "category_name", "subcategory_id", "subcategory_name"]


def _ids(prefix: str) -> list[Column]:
    return [F.col(prefix + c).alias(c) for c in CAT_FIELDS]


def resolve(df: DataFrame, parent: Column, leaf: Column, tree: DataFrame, try_parents: bool = False) -> DataFrame:
    """Add taxonomy ids and names for (parent, leaf) plus ``method``.

    Exact pair first ('path'); with ``try_parents``, a leaf without parent is tried under
    each of :data:`LEAF_ONLY_PARENTS` ('parent'); then a leaf that names exactly one
    subcategory ('leaf'); else null ids ('none'). A leaf shared by several parents is never
    guessed.
    """
    t = tree.select(*CAT_FIELDS)
    base = df.withColumn("_p", parent).withColumn("_l", leaf)
    exact = t.select(
        F.col("category_name").alias("_p"), F.col("subcategory_name").alias("_l"),
        F.struct(*[F.col(c) for c in CAT_FIELDS]).alias("_exact"),
    )
    out = base.join(exact, ["_p", "_l"], "left")
    uniq = t.groupBy(F.col("subcategory_name").alias("_l")).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*[F.col(c) for c in CAT_FIELDS])).alias("_uniq")
    ).where("_n = 1").drop("_n")
    out = out.join(uniq, "_l", "left")
    choice = F.when(F.col("_exact").isNotNull(), F.struct(F.col("_exact").alias("r"), F.lit("path").alias("m")))
    if try_parents:
        order = F.create_map(*[x for i, p in enumerate(LEAF_ONLY_PARENTS) for x in (F.lit(p), F.lit(i))])
        tp = t.where(F.col("category_name").isin(*LEAF_ONLY_PARENTS)).groupBy(F.col("subcategory_name").alias("_l")).agg(
            F.min_by(F.struct(*[F.col(c) for c in CAT_FIELDS]), order[F.col("category_name")]).alias("_tp")
        )
        out = out.join(tp, "_l", "left")
        choice = choice.when(
            F.col("_p").isNull() & F.col("_tp").isNotNull(), F.struct(F.col("_tp").alias("r"), F.lit("parent").alias("m"))
        )
    choice = choice.when(F.col("_uniq").isNotNull(), F.struct(F.col("_uniq").alias("r"), F.lit("leaf").alias("m")))
    out = out.withColumn("_c", choice)
    res = [F.col("_c.r." + c).alias(c) for c in CAT_FIELDS]
    return out.select(*df.columns, *res, F.coalesce(F.col("_c.m"), F.lit("none")).alias("method"))


def split_path(path: Column) -> tuple[Column, Column]:
    """'Parent > Leaf' split on the first ' > ' (parts trimmed); a bare leaf has no parent."""
    has = F.instr(path, " > ") > 0
    parent = F.when(has, strip_ws(F.substring_index(path, " > ", 1)))
    leaf = F.when(has, strip_ws(F.regexp_extract(path, r"(?s)^.*? > (.*)$", 1))).otherwise(strip_ws(path))
    return parent, leaf


def lookup_paths(lookup: DataFrame) -> Column:
    return F.when(F.col("category").isNull(), F.col("subcategory")).otherwise(
        F.concat(F.col("category"), F.lit(" > "), F.col("subcategory"))
    )


def resolve_category_paths(issuer: DataFrame, lookup: DataFrame, tree: DataFrame) -> DataFrame:
    paths = issuer.select(F.col("category_path").alias("_path")).union(lookup.select(lookup_paths(lookup).alias("_path")))
    paths = paths.where(F.col("_path").isNotNull()).distinct()
    p, l = split_path(F.col("_path"))
    r = resolve(paths, p, l, tree)
    return r.select(F.col("_path").alias("path"), *CAT_FIELDS, "method")


def resolved_lookup(lookup: DataFrame, tree: DataFrame) -> DataFrame:
    """Lookup entries keyed by trimmed lower-case merchant, with resolved ids (null when none).

    Two raw keys that normalise alike keep the smallest raw key.
    """
    k = lookup.withColumn("key", norm_key(F.col("merchant_key")))
    first = k.groupBy("key").agg(F.min("merchant_key").alias("merchant_key"))
    k = k.join(first, ["key", "merchant_key"])
    r = resolve(k, strip_ws(F.col("category")), strip_ws(F.col("subcategory")), tree, try_parents=True)
    hit = F.struct(
        F.col("category_id"),
        F.coalesce(F.col("category_name"), F.col("category")).alias("category_name"),
        F.col("subcategory_id"),
        F.coalesce(F.col("subcategory_name"), F.col("subcategory")).alias("subcategory_name"),
        F.concat(F.lit("high_"), F.format_string("%.2f", F.coalesce(F.col("confidence"), F.lit(1.0)))).alias("confidence"),
        F.lit("lookup").alias("matched_in"),
        F.lit(None).cast("string").alias("matched_pattern"),
    )
    return r.select("key", "canonical_name", hit.alias("lookup_hit"))


def resolved_issuer(issuer: DataFrame, tree: DataFrame) -> DataFrame:
    i = issuer.withColumn("_path", F.col("category_path"))
    p, l = split_path(F.col("_path"))
    r = resolve(i, p, l, tree, try_parents=True)
    hit = F.struct(
        F.col("category_id"),
        F.coalesce(F.col("category_name"), p).alias("category_name"),
        F.col("subcategory_id"),
        F.coalesce(F.col("subcategory_name"), l).alias("subcategory_name"),
        F.lit("high_0.95").alias("confidence"),
        F.lit("issuer").alias("matched_in"),
        F.lit(None).cast("string").alias("matched_pattern"),
    )
    r = r.select(strip_ws(F.col("issuer_category")).alias("issuer_key"), hit.alias("issuer_hit"))
    return r.groupBy("issuer_key").agg(F.first("issuer_hit").alias("issuer_hit"))


def _valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Whether Java, which will run the pattern, can compile it."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile("(?i)" + pattern)
        return True
    except IllegalArgumentException:
        return False


def rule_hit(rules: DataFrame, description: Column, merchant: Column) -> Column:
    """First rule, by priority, whose valid pattern matches the description or the merchant.

    The rule table is fixed and written by hand; its valid patterns are compiled once into one
    ordered CASE expression that runs inside generated code.
    """
    rows = rules.where("pattern IS NOT NULL").orderBy("priority").collect()
    expr = None
    for r in rows:
        if not _valid_pattern(rules.sparkSession, r["pattern"]):
            continue
        pat = "(?i)" + r["pattern"]
        cond = F.coalesce(F.lower(description).rlike(pat), F.lit(False)) | F.coalesce(F.lower(merchant).rlike(pat), F.lit(False))
        hit = F.struct(
            F.lit(r["category_id"]).cast("int").alias("category_id"),
            F.lit(r["category_name"]).alias("category_name"),
            F.lit(r["subcategory_id"]).cast("int").alias("subcategory_id"),
            F.lit(r["subcategory_name"]).alias("subcategory_name"),
            F.lit("high").alias("confidence"),
            F.lit("rules").alias("matched_in"),
            F.lit(r["pattern"]).alias("matched_pattern"),
        )
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    return expr if expr is not None else F.lit(None)


def _fixed_hit(tree: DataFrame, confidence: str, matched_in: str) -> DataFrame:
    d = tree.where((F.col("category_name") == DEFAULT_PARENT) & (F.col("subcategory_name") == DEFAULT_LEAF))
    return d.select(
        F.struct(
            F.col("category_id"),
            F.col("category_name"),
            F.col("subcategory_id"),
            F.col("subcategory_name"),
            F.lit(confidence).alias("confidence"),
            F.lit(matched_in).alias("matched_in"),
            F.lit(None).cast("string").alias("matched_pattern"),
        ).alias("h")
    )


def default_ids(tree: DataFrame) -> tuple[int | None, int | None]:
    """Taxonomy ids of Uncategorized > General (one row read from the taxonomy)."""
    rows = _fixed_hit(tree, "", "").limit(1).collect()
    return (rows[0]["h"]["category_id"], rows[0]["h"]["subcategory_id"]) if rows else (None, None)


def _default_struct(ids: tuple[int | None, int | None], confidence: str, matched_in: str) -> Column:
    """Uncategorized > General as a literal struct."""
    cid, sid = ids
    return F.struct(
        F.lit(cid).cast("int").alias("category_id"),
        F.lit(DEFAULT_PARENT).alias("category_name"),
        F.lit(sid).cast("int").alias("subcategory_id"),
        F.lit(DEFAULT_LEAF).alias("subcategory_name"),
        F.lit(confidence).alias("confidence"),
        F.lit(matched_in).alias("matched_in"),
        F.lit(None).cast("string").alias("matched_pattern"),
    )


def categorize(kept: DataFrame, lookup: DataFrame, issuer: DataFrame, rules: DataFrame, tree: DataFrame) -> DataFrame:
    """Category of each kept line: credit override, lookup, issuer label, rules, else default."""
    lk = resolved_lookup(lookup, tree).drop("canonical_name")
    iss = resolved_issuer(issuer, tree)
    j = kept.join(lk, F.lower(kept["merchant"]) == lk["key"], "left").drop("key")
    j = j.join(iss, strip_ws(j["category"]) == iss["issuer_key"], "left").drop("issuer_key")
    rh = rule_hit(rules, F.col("description"), F.col("merchant"))
    ids = default_ids(tree)
    chosen = (
        F.when(F.col("is_credit"), _default_struct(ids, "high", "credit_override"))
        .when(F.col("lookup_hit").isNotNull(), F.col("lookup_hit"))
        .when(F.col("issuer_hit").isNotNull(), F.col("issuer_hit"))
        .otherwise(F.coalesce(rh, _default_struct(ids, "low", "default")))
    )
    return j.withColumn("_cat", chosen).select(
        *kept.columns,
        *[F.col("_cat." + c).alias(c) for c in CAT_FIELDS + ["confidence", "matched_in", "matched_pattern"]],
    )


def unknown_issuer_labels(kept: DataFrame, issuer: DataFrame) -> DataFrame:
    labels = kept.select("account_id", strip_ws(F.col("category")).alias("issuer_category")).where(
        F.col("issuer_category").isNotNull() & (F.col("issuer_category") != "")
    )
    known = issuer.select(strip_ws(F.col("issuer_category")).alias("issuer_category"))
    return labels.join(known, "issuer_category", "left_anti").groupBy("issuer_category").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("account_id").alias("accounts")
    )


def keyword_table(lookup: DataFrame, issuer: DataFrame, tree: DataFrame) -> DataFrame:
    """Per-bank keyword list: every lookup entry whose path resolves, for both banks."""
    paths = resolve_category_paths(issuer, lookup, tree).where(F.col("method") != "none")
    lk = lookup.select(norm_key(F.col("merchant_key")).alias("keyword"), lookup_paths(lookup).alias("path"))
    kw = lk.join(paths, "path").select("keyword", "category_id", "subcategory_id")
    kw = kw.groupBy("keyword").agg(F.min_by(F.struct("category_id", "subcategory_id"), F.col("category_id")).alias("ids"))
    banks = F.explode(F.array(F.lit("amex"), F.lit("bofa"))).alias("bank")
    return kw.select(banks, "keyword", F.col("ids.category_id").alias("category_id"), F.col("ids.subcategory_id").alias("subcategory_id"))


def _pieces(text: Column, n: Column | int) -> Column:
    """All different substrings of ``n`` characters."""
    last = F.char_length(text) - n + 1
    return F.when(last > 0, F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.substr(text, i, F.lit(n))))).otherwise(F.array().cast("array<string>"))


def categorize_by_keyword(kept: DataFrame, keywords: DataFrame) -> DataFrame:
    """Longest (then smallest) keyword of the line's bank found in its lower-cased description.

    Each keyword has an anchor: of its four-character pieces the one that the fewest descriptions
    hold, or the whole keyword if shorter. Different descriptions meet keywords by equal anchors, and
    only those pairs are searched, so neither lines nor keywords are limited in number.
    """
    lines = kept.select("source_file", "row_no", "bank", F.lower("description").alias("text"))
    different = lines.where("text IS NOT NULL").select("bank", "text").distinct()
    words = keywords.where("keyword <> ''")
    sizes = F.array(*[F.lit(n) for n in range(1, ANCHOR_CHARS + 1)])
    held = different.select("bank", "text", F.explode(F.flatten(F.transform(sizes, lambda n: _pieces(F.col("text"), n)))).alias("anchor"))
    frequency = held.groupBy("bank", "anchor").agg(F.count(F.lit(1)).alias("texts"))
    own = words.select("bank", "keyword", F.explode(_pieces(F.col("keyword"), F.least(F.char_length("keyword"), F.lit(ANCHOR_CHARS)))).alias("anchor"))
    anchored = own.join(frequency, ["bank", "anchor"]).groupBy("bank", "keyword").agg(F.min_by("anchor", F.struct("texts", "anchor")).alias("anchor"))
    found = held.join(anchored, ["bank", "anchor"]).where(F.col("text").contains(F.col("keyword")))
    best = found.groupBy("bank", "text").agg(F.min_by("keyword", F.struct(-F.char_length("keyword"), F.col("keyword"))).alias("keyword"))
    ids = words.select("bank", "keyword", "category_id", "subcategory_id")
    return lines.join(best.join(ids, ["bank", "keyword"]), ["bank", "text"]).select("source_file", "row_no", "keyword", "category_id", "subcategory_id")


def taxonomy_matrix(tree: DataFrame) -> DataFrame:
    """The taxonomy laid out for publishing: one column per parent category (in name order),
    its leaves listed downward in id order, shorter columns padded with ''.

    The taxonomy is a fixed, small dimension; its parent names fix the pivot's columns.
    """
    from pyspark.sql import Window

    parents = sorted(r[0] for r in tree.select("category_name").distinct().collect())
    w = Window.partitionBy("category_name").orderBy("subcategory_id")
    ranked = tree.withColumn("position", F.row_number().over(w) - 1)
    m = ranked.groupBy("position").pivot("category_name", parents).agg(F.first("subcategory_name"))
    return m.select("position", *[F.coalesce(F.col(p), F.lit("")).alias(p) for p in parents]).orderBy("position")


def categorization_quality(categorized: DataFrame, matches: DataFrame, current: DataFrame) -> DataFrame:
    """How often each tier's category is the one that the same purchase has in the feed.

    ``matches`` links lines to feed expenses by reference. A line is judged if its expense has a category
    other than General.
    """
    final = strip_ws(F.col("category"))
    given = current.select(F.col("id").alias("feed_id"), F.when(~final.isin("", "General"), final).alias("final"))
    judged = matches.where("method = 'reference'").join(given, "feed_id").select("source_file", "row_no", "final")
    group = ["matched_in", "category_name", "subcategory_name"]
    # Counted per pair of given and final category first, which leaves few rows.
    pairs = categorized.join(judged, ["source_file", "row_no"], "left").groupBy(*group, "final").agg(F.count(F.lit(1)).alias("n"))
    right = F.coalesce(strip_ws(F.col("subcategory_name")) == F.col("final"), F.lit(False))
    wrong = F.col("final").isNotNull() & ~right
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))
    out = pairs.groupBy(*group).agg(
        F.sum("n").alias("lines"),
        total(F.col("final").isNotNull()).alias("judged"),
        total(right).alias("correct"),
        F.min(F.when(wrong, F.struct((-F.col("n")).alias("order"), "final")))["final"].alias("confused_with"),
    )
    return out.select(*group, "lines", "judged", "correct", F.try_divide("correct", "judged").alias("accuracy"), "confused_with")
