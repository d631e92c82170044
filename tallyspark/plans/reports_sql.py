"""Reference SQL (DuckDB dialect) for the ledger and report jobs, for the year 2025.

Each constant states what one job returns, written independently of the DataFrame code, over
the input tables registered as views under their own names. Tests run both and compare.
Rounding is done on whole cents with integer arithmetic, half away from zero, as in the jobs.
"""

from __future__ import annotations

YEAR = 2025

# Whitespace trim (Python's strip): leading and trailing white space of any kind.
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _decoded(label: str) -> str:
    pat = f"'{label}: (-?)\\$(-?)([0-9][0-9,]*(?:\\.[0-9]+)?)'"
    num = f"TRY_CAST(replace(regexp_extract(notes, {pat}, 3), ',', '') AS DECIMAL(18,2))"
    neg = f"(regexp_extract(notes, {pat}, 1) = '-' OR regexp_extract(notes, {pat}, 2) = '-')"
    return f"coalesce(CASE WHEN {neg} THEN -{num} ELSE {num} END, 0::DECIMAL(18,2))"


def _half_up(num: str, den: str) -> str:
    """Whole-number quotient num / den rounded half away from zero (both whole numbers)."""
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END)"


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


def mean_cents(total: str, count: str) -> str:
    return f"(CAST({_half_up(_cents(total), count)} AS DECIMAL(38,0)) * 0.01)::DECIMAL(18,2)"


def pct(part: str, whole: str, width: str = "9,2") -> str:
    """100 * part / whole to two decimals, half up; 0 when whole is 0."""
    q = _half_up(f"{_cents(part)} * 10000", _cents(whole))
    return f"coalesce((CAST({q} AS DECIMAL(38,0)) * 0.01)::DECIMAL({width}), 0::DECIMAL({width}))"


DECODE_SHARE_NOTES_SQL = f"""
SELECT id, {_decoded('Paid')} AS paid, {_decoded('Owe')} AS owed,
       coalesce({_trim("regexp_extract(notes, 'With: (.*?)(?: \\||$)', 1)")}, '') AS names
FROM ledger_rows WHERE notes IS NOT NULL
"""

ANALYSIS_ROWS_SQL = f"""
WITH l AS (
  SELECT *,
    coalesce(my_paid, {_decoded('Paid')}) AS p0,
    coalesce(my_owed, {_decoded('Owe')}) AS o0,
    coalesce(is_refund, false) OR coalesce(regexp_matches(lower(description), 'refund|credit|return'), false) AS rf
  FROM ledger_rows
  WHERE date BETWEEN DATE '{{y0}}-01-01' AND DATE '{{y1}}-12-31' AND feed_id IS NOT NULL AND deleted_at IS NULL
    AND NOT coalesce(lower({_trim('description')}) = 'payment' AND (category = 'General' OR subcategory = 'General'), false)
)
SELECT id, account_id, date, coalesce(category, 'Uncategorized') AS category, subcategory,
  (CASE WHEN rf AND p0 > 0 AND o0 = 0 THEN 0 WHEN rf THEN -abs(p0) ELSE p0 END)::DECIMAL(18,2) AS paid,
  (CASE WHEN rf AND p0 > 0 AND o0 = 0 THEN -p0 WHEN rf THEN -abs(o0) ELSE o0 END)::DECIMAL(18,2) AS owed,
  rf AS is_refund, strftime(date, '%Y-%m') AS year_month, strftime(date, '%B') AS month_name,
  year(date) AS year, merchant, split_type
FROM l
"""


def analysis_rows(y0: int = YEAR, y1: int = YEAR) -> str:
    return ANALYSIS_ROWS_SQL.format(y0=y0, y1=y1)


ANALYSIS_BASE_SQL = f"""
SELECT id, account_id, date, category, subcategory, paid, owed, (paid - owed)::DECIMAL(18,2) AS net,
       is_refund, year_month, month_name
FROM ({analysis_rows()})
"""

MONTHLY_SUMMARY_SQL = f"""
WITH m AS (
  SELECT account_id, year_month, sum(owed) AS s, count(*) AS n, sum(paid) AS p, sum(paid - owed) AS t
  FROM ({analysis_rows()}) GROUP BY ALL
), w AS (
  SELECT *, lag(s) OVER (PARTITION BY account_id ORDER BY year_month) AS prev,
         sum(s) OVER (PARTITION BY account_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM m
)
SELECT account_id, year_month, s::DECIMAL(18,2) AS total_spent_net, {mean_cents('s', 'n')} AS avg_transaction,
  n::BIGINT AS transaction_count, p::DECIMAL(18,2) AS total_paid, t::DECIMAL(18,2) AS total_net,
  cum::DECIMAL(18,2) AS cumulative_spending,
  CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 AND s = 0 THEN 0.0 WHEN prev = 0 THEN NULL
       ELSE CAST({_half_up(f"{_cents('s - prev')} * 10000", _cents('prev'))} AS DOUBLE) / 100 END AS mom_change
FROM w
"""

MONTHLY_TRENDS_SQL = f"""
WITH m AS (
  SELECT account_id, year_month, sum(owed) AS s FROM ({analysis_rows()}) GROUP BY ALL
), w AS (
  SELECT *,
    sum(s) OVER (PARTITION BY account_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    count(s) OVER (PARTITION BY account_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
    sum(s) OVER (PARTITION BY account_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sy,
    count(s) OVER (PARTITION BY account_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ny
  FROM m
)
SELECT account_id, year_month, s::DECIMAL(18,2) AS total_spent, {mean_cents('s3', 'n3')} AS three_month_avg,
       {mean_cents('sy', 'ny')} AS ytd_avg
FROM w
"""

CATEGORY_BREAKDOWN_SQL = f"""
WITH b AS (SELECT * FROM ({analysis_rows()})),
c AS (SELECT account_id, category, sum(owed) AS s, count(*) AS n FROM b GROUP BY ALL),
t AS (SELECT account_id, sum(owed) AS s, count(*) AS n FROM b GROUP BY ALL)
SELECT c.account_id, c.category, c.s::DECIMAL(18,2) AS total, {mean_cents('c.s', 'c.n')} AS average, c.n::BIGINT AS count,
       {pct('c.s', 't.s')} AS percent,
       CAST(row_number() OVER (PARTITION BY c.account_id ORDER BY c.s DESC, c.category) AS INTEGER) AS position
FROM c JOIN t USING (account_id)
UNION ALL
SELECT t.account_id, 'TOTAL', t.s::DECIMAL(18,2), {mean_cents('t.s', 't.n')}, t.n::BIGINT, 100.00::DECIMAL(9,2),
       CAST(k.k + 1 AS INTEGER)
FROM t JOIN (SELECT account_id, count(*) AS k FROM c GROUP BY ALL) k USING (account_id)
"""

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_PIVOT_COLS = ", ".join(
    f"sum(CASE WHEN month(date) = {i + 1} THEN paid - owed ELSE 0 END)::DECIMAL(18,2) AS {m}" for i, m in enumerate(_MONTHS)
)
_PIVOT_SUMS = ", ".join(f"sum({m})::DECIMAL(18,2)" for m in _MONTHS)

CATEGORY_MONTH_PIVOT_SQL = f"""
WITH c AS (
  SELECT account_id, category, {_PIVOT_COLS}, sum(paid - owed)::DECIMAL(18,2) AS total
  FROM ({analysis_rows()}) GROUP BY ALL
)
SELECT account_id, category, {", ".join(_MONTHS)}, total,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, category) AS INTEGER) AS position
FROM c
UNION ALL
SELECT account_id, 'TOTAL', {_PIVOT_SUMS}, sum(total)::DECIMAL(18,2), CAST(count(*) + 1 AS INTEGER)
FROM c GROUP BY account_id
"""

BUDGET_VS_ACTUAL_SQL = f"""
WITH a AS (
  SELECT account_id, category || ' - ' || coalesce(subcategory, 'Other') AS category, sum(paid - owed) AS actual
  FROM ({analysis_rows()}) GROUP BY ALL
), b AS (
  SELECT account_id, {_trim('category')} AS category, sum(budget) AS budget
  FROM (SELECT DISTINCT * FROM budgets) WHERE year = {YEAR} GROUP BY ALL
), j AS (
  SELECT coalesce(a.account_id, b.account_id) AS account_id, coalesce(a.category, b.category) AS category,
         coalesce(a.actual, 0) AS actual, coalesce(b.budget, 0) AS budget
  FROM a FULL OUTER JOIN b ON a.account_id = b.account_id AND a.category = b.category
), r AS (
  SELECT account_id, category, actual::DECIMAL(18,2) AS actual, budget::DECIMAL(18,2) AS budget,
         (actual - budget)::DECIMAL(18,2) AS variance,
         CASE WHEN budget > 0 THEN {pct('actual', 'budget', '12,2')} ELSE 0::DECIMAL(12,2) END AS percent_used,
         CASE WHEN actual - budget <= 0 THEN 'Under Budget' ELSE 'Over Budget' END AS status,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY actual - budget DESC, category) AS INTEGER) AS position
  FROM j
)
SELECT * FROM r
UNION ALL
SELECT account_id, 'TOTAL', sum(actual)::DECIMAL(18,2), sum(budget)::DECIMAL(18,2), sum(variance)::DECIMAL(18,2),
       CASE WHEN sum(budget) > 0 THEN {pct('sum(actual)', 'sum(budget)', '12,2')} ELSE 0::DECIMAL(12,2) END,
       CASE WHEN sum(variance) <= 0 THEN 'Under Budget' ELSE 'Over Budget' END, CAST(count(*) + 1 AS INTEGER)
FROM r GROUP BY account_id
"""

CROSS_ACCOUNT_CATEGORY_MONTH_SQL = f"""
SELECT category, year_month, sum(owed)::DECIMAL(18,2) AS total, count(*)::BIGINT AS transactions,
       count(DISTINCT account_id)::BIGINT AS accounts
FROM ({analysis_rows()}) GROUP BY ALL
"""

SHARED_VS_PERSONAL_SPEND_SQL = f"""
WITH s AS (
  SELECT account_id,
    coalesce(sum(owed) FILTER (WHERE coalesce(split_type, 'self') = 'self'), 0) AS personal,
    coalesce(sum(owed) FILTER (WHERE split_type = 'partner'), 0) AS partner,
    coalesce(sum(owed) FILTER (WHERE split_type = 'split'), 0) AS split
  FROM ({analysis_rows()}) GROUP BY ALL
)
SELECT account_id, personal::DECIMAL(18,2) AS personal, partner::DECIMAL(18,2) AS partner, split::DECIMAL(18,2) AS split,
       (personal + partner + split)::DECIMAL(18,2) AS total, {pct('partner + split', 'personal + partner + split')} AS shared_percent
FROM s
"""

MERCHANT_SPEND_TOPK_SQL = f"""
WITH m AS (
  SELECT account_id, merchant, sum(owed) AS s, count(*) AS n FROM ({analysis_rows()}) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY s DESC, merchant) AS k FROM m
)
SELECT account_id, merchant, s::DECIMAL(18,2) AS total, n::BIGINT AS count, CAST(k AS INTEGER) AS rank FROM r WHERE k <= 10
"""

CATEGORY_YEAR_OVER_YEAR_SQL = f"""
WITH b AS (SELECT * FROM ({analysis_rows(YEAR - 1, YEAR)})),
c AS (
  SELECT account_id, category,
    coalesce(sum(owed) FILTER (WHERE year = {YEAR}), 0) AS this_total,
    coalesce(sum(owed) FILTER (WHERE year = {YEAR - 1}), 0) AS last_total
  FROM b GROUP BY ALL
), t AS (
  SELECT account_id, coalesce(sum(owed) FILTER (WHERE year = {YEAR}), 0) AS ty,
         coalesce(sum(owed) FILTER (WHERE year = {YEAR - 1}), 0) AS ly
  FROM b GROUP BY ALL
)
SELECT account_id, category, this_total::DECIMAL(18,2) AS this_total, last_total::DECIMAL(18,2) AS last_total,
       {pct('this_total', 'ty')} AS this_share, {pct('last_total', 'ly')} AS last_share,
       (this_total - last_total)::DECIMAL(18,2) AS change
FROM c JOIN t USING (account_id)
"""

LEDGER_STATS_SQL = """
SELECT account_id, coalesce(source, 'ALL') AS source, count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE written)::BIGINT AS written_rows,
  count(*) FILTER (WHERE NOT coalesce(written, false))::BIGINT AS unwritten_rows,
  count(feed_id)::BIGINT AS feed_linked, count(deleted_at)::BIGINT AS deleted_rows,
  min(date) AS first_date, max(date) AS last_date
FROM ledger_rows GROUP BY GROUPING SETS ((account_id, source), (account_id))
"""

SETTLEMENT_FLAGS_SQL = f"""
WITH d AS (SELECT id, lower({_trim('description')}) AS d, category, subcategory FROM ledger_rows)
SELECT id,
  coalesce(d = 'settle all balances' OR (regexp_matches(d, '\\bpayment\\b') AND (category = 'General' OR subcategory = 'General')), false) AS export_drop,
  coalesce(d = 'payment' AND (category = 'General' OR subcategory = 'General'), false) AS analysis_drop,
  coalesce(regexp_matches(d, 'payment|autopay|thank you|settle'), false) AS broad_drop
FROM d
"""

REFUND_RATE_BY_MERCHANT_SQL = f"""
SELECT lower({_trim('merchant')}) AS merchant_key,
  count(*) FILTER (WHERE NOT coalesce(is_refund, false))::BIGINT AS charges,
  count(*) FILTER (WHERE coalesce(is_refund, false))::BIGINT AS refunds,
  coalesce(sum(abs(amount)) FILTER (WHERE NOT coalesce(is_refund, false)), 0)::DECIMAL(18,2) AS charged,
  coalesce(sum(abs(amount)) FILTER (WHERE coalesce(is_refund, false)), 0)::DECIMAL(18,2) AS refunded,
  CASE WHEN count(*) FILTER (WHERE NOT coalesce(is_refund, false)) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE coalesce(is_refund, false)) / count(*) FILTER (WHERE NOT coalesce(is_refund, false)) END AS refund_rate
FROM ledger_rows WHERE deleted_at IS NULL GROUP BY ALL
"""

LEARN_MERCHANT_LOOKUP_SQL = f"""
WITH v AS (
  SELECT lower({_trim('merchant')}) AS k, category, subcategory FROM ledger_rows
  WHERE deleted_at IS NULL AND category IS NOT NULL AND subcategory IS NOT NULL AND subcategory <> 'General'
), p AS (SELECT k, category, subcategory, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT k, sum(n) AS total FROM p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, category, subcategory) AS rn FROM p)
SELECT r.k AS merchant_key, category, subcategory, total::BIGINT AS count, n::BIGINT AS primary_count,
       n / total AS confidence
FROM r JOIN t USING (k) WHERE rn = 1 AND total >= 2
"""

ENCODE_SHARE_NOTES_SQL = """
WITH r AS (
  SELECT id, my_paid, my_owed, participant_names,
         coalesce(is_refund, false) AND my_paid <> 0 AND my_owed = 0 AS rc
  FROM ledger_rows WHERE feed_id IS NOT NULL AND my_paid IS NOT NULL AND my_owed IS NOT NULL
)
SELECT id, concat_ws(' | ', 'Imported from feed',
  CASE WHEN NOT rc AND my_paid <> 0 THEN 'Paid: $' || CAST(my_paid AS VARCHAR) END,
  CASE WHEN rc THEN 'Owe: $' || CAST(abs(my_paid) AS VARCHAR) WHEN my_owed <> 0 THEN 'Owe: $' || CAST(my_owed AS VARCHAR) END,
  CASE WHEN coalesce(participant_names, '') <> '' THEN 'With: ' || participant_names END) AS notes
FROM r
"""

# Budget burn to 2025-06-30, day 181 of 365.
BUDGET_BURN_RATE_SQL = f"""
WITH a AS (
  SELECT account_id, category || ' - ' || coalesce(subcategory, 'Other') AS category, sum(paid - owed) AS actual
  FROM ({analysis_rows()}) WHERE date <= DATE '{YEAR}-06-30' GROUP BY ALL
), b AS (
  SELECT account_id, {_trim('category')} AS category, sum(budget) AS budget
  FROM (SELECT DISTINCT * FROM budgets) WHERE year = {YEAR} GROUP BY ALL
), j AS (
  SELECT b.account_id, b.category, coalesce(a.actual, 0)::DECIMAL(18,2) AS actual, b.budget::DECIMAL(18,2) AS budget,
    (CAST({_half_up(f"{_cents('b.budget')} * 181", '365')} AS DECIMAL(38,0)) * 0.01)::DECIMAL(18,2) AS prorated
  FROM b LEFT JOIN a USING (account_id, category)
)
SELECT *, (actual - prorated)::DECIMAL(18,2) AS burn, actual - prorated <= 0 AS on_track FROM j
"""

_MERCHANT = f"lower(CASE WHEN coalesce({_trim('description')}, '') = '' THEN {_trim('merchant')} ELSE {_trim('description')} END)"

RECURRING_CHARGES_SQL = f"""
WITH m AS (
  SELECT account_id, {_MERCHANT} AS merchant, year(date) * 12 + month(date) - 1 AS m,
    sum(abs(coalesce(raw_amount, amount))) AS spent, count(*) AS n
  FROM ledger_rows
  WHERE deleted_at IS NULL AND NOT is_refund
    AND NOT coalesce(regexp_matches(lower(description), 'payment|autopay|thank you|settle'), false)
  GROUP BY ALL
), starts AS (
  SELECT a.* FROM m a LEFT JOIN m b ON a.account_id = b.account_id AND a.merchant = b.merchant AND a.m = b.m + 1 WHERE b.m IS NULL
), runs AS (
  SELECT m.*, (SELECT max(s.m) FROM starts s WHERE s.account_id = m.account_id AND s.merchant = m.merchant AND s.m <= m.m) AS first FROM m
)
SELECT r.account_id, merchant, printf('%04d-%02d', first // 12, first % 12 + 1) AS first_month,
  printf('%04d-%02d', max(m) // 12, max(m) % 12 + 1) AS last_month, count(*)::INT AS months, sum(n)::BIGINT AS charges,
  sum(spent)::DECIMAL(18,2) AS total, min(spent)::DECIMAL(18,2) AS lowest, max(spent)::DECIMAL(18,2) AS highest,
  arg_max(spent, m)::DECIMAL(18,2) AS last_amount, max(m) >= any_value(l.latest) - 1 AS active
FROM runs r JOIN (SELECT account_id, max(m) AS latest FROM m GROUP BY ALL) l ON r.account_id = l.account_id
GROUP BY r.account_id, merchant, first HAVING count(*) >= 3
"""

LEDGER_RECATEGORIZE_SQL = f"""
WITH tree AS (
  SELECT category_name, subcategory_name, min(subcategory_id) AS subcategory_id, arg_min(category_id, subcategory_id) AS category_id
  FROM category_tree GROUP BY ALL
), said AS (
  SELECT seq, account_id, lower({_trim('description')}) AS k, lower({_trim('action')}) AS act,
    CASE WHEN act = 'corrected' THEN corrected_category ELSE category_name END AS c,
    CASE WHEN act = 'corrected' THEN corrected_subcategory ELSE subcategory_name END AS s
  FROM review_feedback
), won AS (
  SELECT said.*, tree.category_id, tree.subcategory_id FROM said JOIN tree ON c = tree.category_name AND s = tree.subcategory_name
  WHERE act IN ('approved', 'corrected') QUALIFY row_number() OVER (PARTITION BY account_id, k ORDER BY seq DESC) = 1
)
SELECT l.id AS ledger_id, l.account_id, seq, l.category AS old_category, l.subcategory AS old_subcategory, won.category_id, c AS category,
  won.subcategory_id, s AS subcategory, feed_id IS NOT NULL AS in_feed
FROM (SELECT *, {_MERCHANT} AS k FROM ledger_rows WHERE deleted_at IS NULL) l JOIN won ON l.account_id = won.account_id AND l.k = won.k
WHERE l.category IS DISTINCT FROM c OR l.subcategory IS DISTINCT FROM s
"""
