"""Reference SQL (DuckDB dialect) for the feed jobs, over the tables registered as views.

The window of the snapshot is the calendar year 2025, the jobs' default.
"""

from __future__ import annotations

from tallyspark.plans.reports_sql import YEAR, _decoded

# White space as Java's Unicode-aware \s sees it (RE2's \s covers ASCII only).
_WS = "[\\s\\v\\x{85}\\p{Z}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def strict_decimal(x: str) -> str:
    return f"TRY_CAST(regexp_replace({x}, '{_WS}|\\$', '', 'g') AS DECIMAL(18,2))"


def lenient(x: str) -> str:
    return f"coalesce({strict_decimal(x)}, 0::DECIMAL(18,2))"


def feed_date(x: str) -> str:
    head = f"split_part({x}, 'T', 1)"
    return f"CASE WHEN regexp_matches({head}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST(TRY_STRPTIME({head}, '%Y-%m-%d') AS DATE) END"


def norm_ref(x: str) -> str:
    return f"regexp_replace({trim(x)}, '^[''\"]+|[''\"]+$', '', 'g')"


CURRENT_SQL = f"""
SELECT id, account_id, {feed_date('date')} AS date, description, {strict_decimal('cost')} AS cost,
       coalesce(details, '') AS details, category, updated_at, users
FROM (SELECT * FROM feed_expenses QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
WHERE NOT coalesce({trim('deleted_at')} <> '', false)
"""

EXPENSE_FEED_SCAN_SQL = f"""
SELECT id, account_id, date, description, cost, details, category, updated_at
FROM ({CURRENT_SQL}) WHERE date BETWEEN DATE '{YEAR}-01-01' AND DATE '{YEAR}-12-31'
"""

FLAT_SQL = f"""
WITH c AS (
  SELECT c.*, a.my_user_id, a.self_user_id, a.partner_user_id
  FROM ({CURRENT_SQL}) c LEFT JOIN account_users a USING (account_id)
), s AS (
  SELECT *,
    list_filter(users, lambda u: u.user_id = my_user_id) AS mine,
    cost < 0 OR coalesce(regexp_matches(lower(description), 'refund|credit|return'), false) AS rf
  FROM c
), f AS (
  SELECT *,
    array_to_string(list_transform(
      list_sort(list_transform(users, lambda u, i: {{'k': lower(coalesce(u.first_name, CAST(u.user_id AS VARCHAR))), 'i': i,
                                                  'n': coalesce(u.first_name, CAST(u.user_id AS VARCHAR))}})),
      lambda x: x.n), ', ') AS participant_names,
    CASE WHEN len(mine) > 0 THEN abs({lenient('mine[1].paid')}) ELSE 0 END::DECIMAL(18,2) AS my_paid,
    CASE WHEN len(mine) > 0 THEN abs({lenient('mine[1].owed')}) ELSE 0 END::DECIMAL(18,2) AS my_owed,
    CASE
      WHEN list_bool_or(list_transform(users, lambda u: u.user_id = self_user_id)) THEN 'self'
      WHEN list_sort(list_distinct(list_transform(users, lambda u: u.user_id))) = list_sort([my_user_id, partner_user_id]) THEN 'partner'
      WHEN list_bool_or(list_transform(users, lambda u: u.user_id IS DISTINCT FROM my_user_id
                        AND ({lenient('u.paid')} > 0 OR {lenient('u.owed')} > 0))) THEN 'split'
      ELSE 'self' END AS split_type
  FROM s
)
SELECT *, coalesce(rf, false) AS is_refund,
  (CASE WHEN coalesce(rf, false) THEN my_owed - my_paid ELSE my_paid - my_owed END)::DECIMAL(18,2) AS my_net
FROM f
"""

FLATTEN_EXPENSE_SHARES_SQL = f"""
SELECT id, account_id, participant_names, my_paid, my_owed, my_net, is_refund, split_type FROM ({FLAT_SQL})
"""

FEED_BALANCES_SQL = f"""
SELECT account_id, CAST(year(date) AS INTEGER) AS year,
  sum(CASE WHEN is_refund THEN -my_paid ELSE my_paid END)::DECIMAL(18,2) AS paid,
  sum(CASE WHEN is_refund THEN -my_owed ELSE my_owed END)::DECIMAL(18,2) AS owed,
  sum(CASE WHEN is_refund THEN my_owed - my_paid ELSE my_paid - my_owed END)::DECIMAL(18,2) AS balance,
  count(*)::BIGINT AS expenses, count(*) FILTER (WHERE split_type <> 'self')::BIGINT AS shared
FROM ({FLAT_SQL}) GROUP BY ALL
"""


def _bad_share(x: str) -> str:
    return f"({x} IS NULL OR {trim(x)} = '' OR {strict_decimal(x)} IS NULL)"


def _abs_sum(field: str) -> str:
    return f"coalesce(list_sum(list_transform(users, lambda u: coalesce(abs({strict_decimal('u.' + field)}), 0))), 0)"


FEED_SHARE_VALIDATION_SQL = f"""
WITH v AS (SELECT DISTINCT ON (id, updated_at) * FROM feed_expenses),
i AS (
  SELECT id, updated_at, account_id, list_filter([
    CASE WHEN {feed_date('date')} IS NULL THEN 'bad_date' END,
    CASE WHEN {strict_decimal('cost')} IS NULL THEN 'bad_cost' END,
    CASE WHEN list_bool_or(list_transform(users, lambda u: {_bad_share('u.paid')} OR {_bad_share('u.owed')})) THEN 'bad_share' END,
    CASE WHEN {strict_decimal('cost')} IS NOT NULL AND abs({_abs_sum('paid')} - abs({strict_decimal('cost')})) > 0.01 THEN 'paid_mismatch' END,
    CASE WHEN {strict_decimal('cost')} IS NOT NULL AND abs({_abs_sum('owed')} - abs({strict_decimal('cost')})) > 0.01 THEN 'owed_mismatch' END,
    CASE WHEN coalesce(len(users), 0) = 0 THEN 'no_users' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM v
)
SELECT * FROM i WHERE len(issues) > 0
"""

EXPENSE_TO_LEDGER_SQL = f"""
SELECT id AS feed_id, account_id, date, description AS merchant,
  regexp_replace(coalesce(description, '') || ' | ' || coalesce(details, ''), '^[ |]+|[ |]+$', '', 'g') AS raw_description,
  my_net AS amount, cost AS raw_amount, 'feed' AS source, coalesce(category, 'Uncategorized') AS category,
  coalesce(cost < 0, false) AS is_refund, split_type <> 'self' AS is_shared,
  CASE WHEN length({norm_ref('details')}) > 5 THEN {norm_ref('details')} END AS cc_reference_id,
  'USD' AS currency, my_paid, my_owed, split_type
FROM ({FLAT_SQL})
"""

SYNC_DIFF_SQL = f"""
WITH f AS (SELECT * FROM ({FLAT_SQL})),
l AS (
  SELECT feed_id, id AS ledger_id, date AS l_date, merchant, subcategory, split_type AS l_split, cc_reference_id AS l_ref,
         participant_names AS l_names, deleted_at,
         coalesce(my_paid, {_decoded('Paid')}) - coalesce(my_owed, {_decoded('Owe')}) AS l_diff
  FROM ledger_rows WHERE feed_id IS NOT NULL
), j AS (
  SELECT f.*, l.*, CASE WHEN f.is_refund THEN -l_diff ELSE l_diff END AS l_net, {norm_ref('f.details')} AS ref
  FROM f JOIN l ON f.id = l.feed_id
)
SELECT account_id, id AS feed_id, ledger_id, list_sort(list_filter([
  CASE WHEN coalesce(abs(l_net - my_net) > 0.01, (l_net IS NULL) <> (my_net IS NULL)) THEN 'amount' END,
  CASE WHEN l_date IS DISTINCT FROM date THEN 'date' END,
  CASE WHEN {trim('description')} IS DISTINCT FROM merchant THEN 'description' END,
  CASE WHEN category IS NOT NULL AND category IS DISTINCT FROM subcategory THEN 'category' END,
  CASE WHEN split_type IS DISTINCT FROM l_split THEN 'split_type' END,
  CASE WHEN coalesce(length(ref) >= 6, false) AND ref IS DISTINCT FROM l_ref THEN 'cc_reference_id' END,
  CASE WHEN participant_names IS DISTINCT FROM l_names THEN 'participant_names' END
], lambda x: x IS NOT NULL)) AS changed_fields, deleted_at IS NOT NULL AS is_deleted_in_ledger
FROM j
"""

LINK_POSTINGS_TO_FEED_SQL = f"""
WITH t AS (
  SELECT id AS feed_id, account_id, {norm_ref('details')} AS ref,
         coalesce(cost < 0, false) OR coalesce(regexp_matches(lower(description), 'refund|credit|return'), false) AS refund, updated_at
  FROM ({CURRENT_SQL}) WHERE id NOT IN (SELECT feed_id FROM ledger_rows WHERE feed_id IS NOT NULL)
), c AS (
  SELECT id AS ledger_id, account_id, {norm_ref('cc_reference_id')} AS ref, coalesce(is_refund, false) AS refund
  FROM ledger_rows WHERE feed_id IS NULL AND cc_reference_id IS NOT NULL
), m AS (
  SELECT c.ledger_id, c.account_id, t.feed_id FROM c JOIN t USING (account_id, ref, refund)
  QUALIFY row_number() OVER (PARTITION BY c.ledger_id ORDER BY t.updated_at, t.feed_id) = 1
)
SELECT ledger_id, account_id, feed_id FROM m QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY ledger_id) = 1
"""


def _sync_changes_sql(y: int = YEAR) -> str:
    """Change set of a sync over the calendar year ``y`` (after linking posted rows)."""
    win = f"date BETWEEN DATE '{y}-01-01' AND DATE '{y}-12-31'"
    return f"""
    WITH f AS (SELECT * FROM ({FLAT_SQL})),
    links AS ({LINK_POSTINGS_TO_FEED_SQL}),
    lg AS (SELECT l.* REPLACE (coalesce(l.feed_id, k.feed_id) AS feed_id) FROM ledger_rows l LEFT JOIN links k ON k.ledger_id = l.id),
    l AS (
      SELECT feed_id, id AS ledger_id, account_id AS l_account_id, date AS l_date, merchant, subcategory, split_type AS l_split,
             cc_reference_id AS l_ref, participant_names AS l_names, deleted_at,
             coalesce(my_paid, {_decoded('Paid')}) - coalesce(my_owed, {_decoded('Owe')}) AS l_diff
      FROM lg WHERE feed_id IS NOT NULL
    ),
    active AS (SELECT DISTINCT account_id FROM f WHERE {win}),
    ids AS (SELECT id AS feed_id FROM f WHERE {win} UNION SELECT feed_id FROM l),
    j AS (
      SELECT ids.feed_id, f.account_id AS f_account_id, f.date AS f_date, f.description, f.cost, f.category, f.my_net, f.is_refund,
             f.split_type, f.participant_names, {norm_ref('f.details')} AS ref, l.*
      FROM ids LEFT JOIN f ON f.id = ids.feed_id LEFT JOIN l ON l.feed_id = ids.feed_id
    ), c AS (
      SELECT *, coalesce(f_account_id, l_account_id) AS account_id,
        CASE WHEN is_refund THEN -l_diff ELSE l_diff END AS l_net,
        list_sort(list_filter([
          CASE WHEN coalesce(abs((CASE WHEN is_refund THEN -l_diff ELSE l_diff END) - my_net) > 0.01,
                             (l_diff IS NULL) <> (my_net IS NULL)) THEN 'amount' END,
          CASE WHEN l_date IS DISTINCT FROM f_date THEN 'date' END,
          CASE WHEN {trim('description')} IS DISTINCT FROM merchant THEN 'description' END,
          CASE WHEN category IS NOT NULL AND category IS DISTINCT FROM subcategory THEN 'category' END,
          CASE WHEN split_type IS DISTINCT FROM l_split THEN 'split_type' END,
          CASE WHEN coalesce(length(ref) >= 6, false) AND ref IS DISTINCT FROM l_ref THEN 'cc_reference_id' END,
          CASE WHEN participant_names IS DISTINCT FROM l_names THEN 'participant_names' END
        ], lambda x: x IS NOT NULL)) AS fields
      FROM j
    )
    SELECT account_id, feed_id, CASE
        WHEN ledger_id IS NULL THEN 'inserted'
        WHEN f_account_id IS NULL THEN CASE WHEN deleted_at IS NULL AND l_date BETWEEN DATE '{y}-01-01' AND DATE '{y}-12-31'
                                            THEN 'deleted' ELSE 'unchanged' END
        WHEN deleted_at IS NOT NULL THEN 'revived'
        WHEN len(fields) > 0 THEN 'updated'
        ELSE 'unchanged' END AS change,
      CASE WHEN f_account_id IS NOT NULL AND ledger_id IS NOT NULL THEN fields ELSE []::VARCHAR[] END AS changed_fields,
      year(coalesce(f_date, l_date)) AS year, f_account_id IS NOT NULL AND cost IS NULL AS cost_error
    FROM c WHERE account_id IN (SELECT account_id FROM active)
    """


LEDGER_SYNC_SQL = f"SELECT account_id, feed_id, change, changed_fields FROM ({_sync_changes_sql()})"

RUN_COUNTERS_SQL = f"""
WITH s AS ({_sync_changes_sql()})
SELECT account_id, CAST(year AS INTEGER) AS year, count(*)::BIGINT AS checked,
  count(*) FILTER (WHERE change = 'inserted')::BIGINT AS inserted, count(*) FILTER (WHERE change = 'updated')::BIGINT AS updated,
  count(*) FILTER (WHERE change = 'revived')::BIGINT AS revived, count(*) FILTER (WHERE change = 'unchanged')::BIGINT AS unchanged,
  count(*) FILTER (WHERE change = 'deleted')::BIGINT AS deleted, count(*) FILTER (WHERE cost_error)::BIGINT AS errors
FROM s GROUP BY GROUPING SETS ((account_id, year), (account_id))
"""

# Defaults of the bulk re-categorisation job: noodle bars and cafes except one chain, now
# under Food and drink > Dining out, moved to Groceries.
BULK_RECATEGORIZE_SQL = f"""
WITH s AS ({EXPENSE_FEED_SCAN_SQL}), t AS (SELECT * FROM category_tree WHERE subcategory_name = 'Groceries')
SELECT s.id, s.account_id, s.category AS old_category, t.category_id AS new_category_id, t.subcategory_id AS new_subcategory_id,
  t.subcategory_name AS new_subcategory_name, NOT coalesce({trim('s.category')} = 'Groceries', false) AS changed
FROM s CROSS JOIN t
WHERE regexp_matches(coalesce(s.description, ''), '(?i)noodle bar|cafe') AND NOT regexp_matches(coalesce(s.description, ''), '(?i)galgal')
  AND {trim('s.category')} = 'Dining out'
"""

REBALANCE_SELF_SPLITS_SQL = f"""
WITH f AS (SELECT * FROM ({FLAT_SQL})),
c AS (
  SELECT * FROM f WHERE split_type = 'self' AND len(users) = 2
    AND coalesce(users[1].first_name, CAST(users[1].user_id AS VARCHAR)) = coalesce(users[2].first_name, CAST(users[2].user_id AS VARCHAR))
), t AS (SELECT sum(abs(cost))::DECIMAL(18,2) AS total FROM c),
o AS (SELECT *, list_bool_or(list_transform(users, lambda u: u.user_id = my_user_id)) AS is_mine,
             list_filter(users, lambda u: u.user_id IS DISTINCT FROM my_user_id) AS others FROM c)
SELECT id, account_id, CASE WHEN coalesce(is_mine, false) THEN 'rebalanced' ELSE 'skipped' END AS outcome,
  CASE WHEN coalesce(is_mine, false) THEN 0::DECIMAL(18,2) END AS my_paid,
  CASE WHEN coalesce(is_mine, false) THEN abs(cost)::DECIMAL(18,2) END AS my_owed,
  CASE WHEN coalesce(is_mine, false) THEN others[1].user_id END AS other_user_id,
  CASE WHEN coalesce(is_mine, false) THEN abs(cost)::DECIMAL(18,2) END AS other_paid,
  t.total AS total_amount
FROM o CROSS JOIN t
"""
