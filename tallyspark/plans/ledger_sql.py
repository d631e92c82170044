"""Reference SQL (DuckDB dialect) for the ledger matching, refund and export jobs.

The pair and as-of conditions are written here as plain range joins, which is what the jobs'
bucketed equi-joins must reproduce. The export year is 2025, the jobs' default.
"""

from __future__ import annotations

from tallyspark.plans.feed_sql import CURRENT_SQL, norm_ref, trim
from tallyspark.plans.reports_sql import YEAR, _decoded, pct
from tallyspark.plans.statements_sql import KEPT_SQL

NEAR_DUPLICATES_SQL = """
WITH l AS (SELECT id, account_id, merchant, date, amount FROM ledger_rows WHERE deleted_at IS NULL AND merchant IS NOT NULL)
SELECT a.account_id, a.id AS id_a, b.id AS id_b, CAST(abs(date_diff('day', a.date, b.date)) AS INTEGER) AS days_apart,
       abs(a.amount - b.amount)::DECIMAL(18,2) AS amount_diff
FROM l a JOIN l b ON a.account_id = b.account_id AND a.merchant = b.merchant AND a.id < b.id
 AND abs(date_diff('day', a.date, b.date)) <= 3 AND abs(a.amount - b.amount) <= 0.01
"""

_LIVE = f"""
SELECT id, account_id, date, abs(amount) AS amt, merchant, {norm_ref('cc_reference_id')} AS ref,
       coalesce(is_refund, false) AS rf
FROM ledger_rows WHERE deleted_at IS NULL
"""

MATCH_REFUNDS_SQL = f"""
WITH l AS ({_LIVE}),
r AS (SELECT * FROM l WHERE rf), o AS (SELECT * FROM l WHERE NOT rf),
by_ref AS (
  SELECT r.id AS refund_id, o.id AS oid, o.date AS odate FROM r JOIN o
    ON r.account_id = o.account_id AND r.ref = o.ref AND r.ref <> '' AND o.amt >= r.amt - 0.01
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY o.date DESC, o.id DESC) = 1
), by_m AS (
  SELECT r.id AS refund_id, o.id AS oid, o.date AS odate FROM r JOIN o
    ON r.account_id = o.account_id AND r.merchant = o.merchant AND o.amt >= r.amt - 0.01
   AND o.date BETWEEN r.date - INTERVAL 90 DAY AND r.date
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY o.date DESC, abs(o.amt - r.amt), o.id) = 1
)
SELECT r.id AS refund_id, r.account_id, coalesce(br.oid, bm.oid) AS original_id,
  CASE WHEN br.oid IS NOT NULL THEN 'txn_id' WHEN bm.oid IS NOT NULL THEN 'merchant_amount' END AS method,
  CAST(date_diff('day', coalesce(br.odate, bm.odate), r.date) AS INTEGER) AS days_apart
FROM r LEFT JOIN by_ref br ON br.refund_id = r.id LEFT JOIN by_m bm ON bm.refund_id = r.id
"""

REFUND_RECONCILIATION_SQL = f"""
WITH m AS ({MATCH_REFUNDS_SQL}),
j AS (
  SELECT m.*, r.date AS rdate, abs(r.amount) AS ramt, abs(o.amount) AS oamt, o.category, o.subcategory
  FROM m JOIN ledger_rows r ON r.id = m.refund_id LEFT JOIN ledger_rows o ON o.id = m.original_id
), f AS (
  SELECT *, original_id IS NOT NULL AND row_number() OVER (PARTITION BY original_id ORDER BY rdate, refund_id) = 1 AS ok FROM j
)
SELECT refund_id, CASE WHEN ok THEN original_id END AS original_id, CASE WHEN ok THEN 'matched' ELSE 'manual_review' END AS status,
  CASE WHEN ok THEN method END AS method,
  CASE WHEN ok THEN {pct('ramt', 'oamt')} END AS refund_percentage,
  CASE WHEN ok THEN {pct('ramt', 'oamt')} < 95 END AS is_partial_refund,
  CASE WHEN ok THEN (oamt - ramt)::DECIMAL(18,2) END AS net_cost,
  CASE WHEN ok THEN category END AS category, CASE WHEN ok THEN subcategory END AS subcategory
FROM f
"""

REFUND_POSTINGS_SQL = """
WITH r AS (
  SELECT l.*, a.my_user_id, a.self_user_id FROM ledger_rows l LEFT JOIN account_users a USING (account_id)
  WHERE coalesce(l.is_refund, false) AND l.deleted_at IS NULL AND l.feed_id IS NULL
), legs AS (
  SELECT id, account_id, 'me' AS leg, my_user_id AS user_id, abs(amount) AS paid, 0 AS owed, date, description, merchant, cc_reference_id FROM r
  UNION ALL
  SELECT id, account_id, 'self', self_user_id, 0, abs(amount), date, description, merchant, cc_reference_id FROM r
)
SELECT id AS ledger_id, account_id, leg, user_id, paid::DECIMAL(18,2) AS paid, owed::DECIMAL(18,2) AS owed, date,
  coalesce(description, merchant) AS description,
  coalesce(cc_reference_id, 'CREDIT_' || substr(sha256('credit:' || CAST(id AS VARCHAR)), 1, 16)) AS details
FROM legs
"""

_NAMES = "coalesce(participant_names, coalesce(" + trim("regexp_extract(notes, 'With: (.*?)(?: \\||$)', 1)") + ", ''))"

EXPORT_PROJECTION_SQL = f"""
WITH r AS (
  SELECT l.*, {trim('a.my_name')} AS me, {_NAMES} AS names,
    CASE WHEN l.raw_amount IS NOT NULL AND l.raw_amount <> 0 THEN abs(l.raw_amount) ELSE abs(l.amount) END AS amt0,
    coalesce(l.my_paid, {_decoded('Paid')}) AS p0, coalesce(l.my_owed, {_decoded('Owe')}) AS o0,
    coalesce(l.is_refund, false) OR coalesce(regexp_matches(lower(coalesce(l.description, l.merchant)), 'refund|credit|return'), false) AS rf
  FROM ledger_rows l LEFT JOIN account_users a USING (account_id)
  WHERE l.date BETWEEN DATE '{YEAR}-01-01' AND DATE '{YEAR}-12-31' AND l.deleted_at IS NULL
), k AS (
  SELECT *,
    CASE WHEN coalesce(is_shared, false) THEN (((amt0 * 100)::BIGINT + 1) // 2)::DECIMAL(18,0) * 0.01 ELSE amt0 END AS fill
  FROM r
  WHERE list_contains(list_transform(string_split(names, ','), lambda x: {trim('x')}), me)
    AND NOT coalesce(lower({trim('description')}) = 'settle all balances'
        OR (regexp_matches(lower({trim('description')}), '\\bpayment\\b') AND lower({trim('category')}) = 'general'), false)
), s AS (
  SELECT *, CASE WHEN rf THEN -1 ELSE 1 END AS sg,
    CASE WHEN p0 = 0 AND o0 = 0 THEN fill ELSE p0 END AS p1, CASE WHEN p0 = 0 AND o0 = 0 THEN fill ELSE o0 END AS o1
  FROM k
)
SELECT account_id, id AS ledger_id, feed_id, date, (amt0 * sg)::DECIMAL(18,2) AS amount,
  coalesce(category, 'Uncategorized') AS category, description, cc_reference_id AS details,
  coalesce(split_type, 'self') AS split_type, names AS participant_names,
  (abs(p1) * sg)::DECIMAL(18,2) AS my_paid, (abs(o1) * sg)::DECIMAL(18,2) AS my_owed,
  ((abs(p1) - abs(o1)) * sg)::DECIMAL(18,2) AS my_net,
  sha256(strftime(date, '%Y-%m-%d') || '|' || CAST((amt0 * sg)::DECIMAL(18,2) AS VARCHAR) || '|' || coalesce({trim('description')}, '')) AS fingerprint
FROM s
"""

EXPORT_UNWRITTEN_SQL = f"""
SELECT p.ledger_id, p.account_id, p.date, p.amount, p.description, p.fingerprint, p.feed_id IS NOT NULL AS marked
FROM ({EXPORT_PROJECTION_SQL}) p JOIN ledger_rows l ON l.id = p.ledger_id
WHERE NOT coalesce(l.written, false)
"""

YEARLY_EXPORT_SQL = f"""
SELECT * FROM ({EXPORT_PROJECTION_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM export_marks m WHERE m.account_id = p.account_id AND m.kind = 'id' AND m.value = CAST(p.feed_id AS VARCHAR))
  AND NOT EXISTS (SELECT 1 FROM export_marks m WHERE m.account_id = p.account_id AND m.kind = 'fingerprint' AND m.value = p.fingerprint)
"""

MATCH_EXPENSES_FUZZY_SQL = f"""
WITH k AS (SELECT source_file, row_no, account_id, date, amount, merchant, import_ref AS ref FROM ({KEPT_SQL})),
f AS (SELECT id, account_id, date, cost, description, {norm_ref('details')} AS ref, updated_at FROM ({CURRENT_SQL})),
by_ref AS (
  SELECT k.source_file, k.row_no, f.id FROM k JOIN f ON k.account_id = f.account_id AND k.ref = f.ref AND k.ref <> ''
  QUALIFY row_number() OVER (PARTITION BY k.source_file, k.row_no ORDER BY f.updated_at DESC, f.id) = 1
), by_amt AS (
  SELECT k.source_file, k.row_no, f.id FROM k JOIN f ON k.account_id = f.account_id AND k.date = f.date
   AND abs(f.cost - k.amount) <= greatest(abs(f.cost), abs(k.amount)) * 0.00001
  QUALIFY row_number() OVER (PARTITION BY k.source_file, k.row_no
     ORDER BY coalesce(contains(lower(f.description), lower(k.merchant)), false) DESC, f.updated_at DESC, f.id) = 1
)
SELECT k.source_file, k.row_no, coalesce(r.id, a.id) AS feed_id,
  CASE WHEN r.id IS NOT NULL THEN 'reference' WHEN a.id IS NOT NULL THEN 'date_amount' END AS method
FROM k LEFT JOIN by_ref r USING (source_file, row_no) LEFT JOIN by_amt a USING (source_file, row_no)
"""

UNPOSTED_CHARGES_SQL = f"""
WITH k AS (SELECT * FROM ({KEPT_SQL})),
c AS (
  SELECT * FROM k WHERE NOT is_credit AND import_ref IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ledger_rows l WHERE l.account_id = k.account_id AND {norm_ref('l.cc_reference_id')} = k.import_ref)
    AND (source_file, row_no) NOT IN (SELECT (source_file, row_no) FROM ({MATCH_EXPENSES_FUZZY_SQL}) WHERE feed_id IS NOT NULL)
), f AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY account_id, import_ref ORDER BY file_ts, source_file, row_no) = 1
), latest AS (SELECT account_id, max(CAST(file_ts AS DATE)) AS d FROM statement_lines GROUP BY ALL)
SELECT f.account_id, f.import_ref AS cc_reference_id, f.source_file, f.row_no, f.date, f.amount,
       CAST(date_diff('day', f.date, latest.d) AS INTEGER) AS days_waiting
FROM f JOIN latest USING (account_id)
"""
