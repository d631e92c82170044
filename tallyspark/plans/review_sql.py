"""Reference SQL (DuckDB dialect) for the merchant review jobs.

The queue-based statements embed the import, whose categorisation needs the valid regex rules;
they are built by functions that take those rules.
"""

from __future__ import annotations

from tallyspark.plans.feed_sql import trim
from tallyspark.plans.statements_sql import statement_import_sql


def _nonblank(x: str) -> str:
    return f"CASE WHEN {trim(x)} = '' THEN NULL ELSE {trim(x)} END"


_ACT = f"lower({trim('action')})"

APPLY_REVIEW_FEEDBACK_SQL = f"""
WITH d AS (
  SELECT *, {_ACT} AS act,
    CASE WHEN {_ACT} = 'corrected'
         THEN coalesce({_nonblank('corrected_merchant')}, {_nonblank('expected_merchant')}, {_nonblank('description')})
         ELSE coalesce({_nonblank('expected_merchant')}, {_nonblank('description')}) END AS name
  FROM review_feedback
), k AS (SELECT *, lower(name) AS key FROM d WHERE name IS NOT NULL),
lk AS (
  SELECT lower({trim('merchant_key')}) AS key,
         arg_min(struct_pack(canonical_name := canonical_name, category := category, subcategory := subcategory), merchant_key) AS o
  FROM merchant_lookup GROUP BY ALL
), ap AS (
  SELECT key, arg_min(struct_pack(canonical_name := name, category := category_name, subcategory := subcategory_name), seq) AS a
  FROM k WHERE act = 'approved' GROUP BY ALL
), co AS (
  SELECT key, arg_max(struct_pack(canonical_name := name, category := corrected_category, subcategory := corrected_subcategory), seq) AS c
  FROM k WHERE act = 'corrected' GROUP BY ALL
), j AS (
  SELECT coalesce(lk.key, ap.key, co.key) AS key, lk.o, ap.a, co.c
  FROM lk FULL JOIN ap ON lk.key = ap.key FULL JOIN co ON coalesce(lk.key, ap.key) = co.key
), n AS (SELECT *, coalesce(c, o, a) AS v FROM j)
SELECT key AS merchant_key, v.canonical_name, v.category, v.subcategory,
  o.canonical_name AS old_canonical_name, o.category AS old_category, o.subcategory AS old_subcategory,
  CASE WHEN o IS NULL THEN 'added'
       WHEN o.canonical_name IS DISTINCT FROM v.canonical_name OR o.category IS DISTINCT FROM v.category
            OR o.subcategory IS DISTINCT FROM v.subcategory THEN 'updated'
       ELSE 'unchanged' END AS change
FROM n
"""

CORRECTION_PATTERNS_SQL = f"""
WITH c AS (SELECT * FROM review_feedback WHERE {_ACT} = 'corrected'),
t AS (
  SELECT account_id, concat_ws(' > ', category_name, subcategory_name) AS from_path,
         concat_ws(' > ', corrected_category, corrected_subcategory) AS to_path
  FROM c
), g AS (
  SELECT account_id, from_path, to_path, count(*) AS transitions FROM t WHERE from_path <> to_path GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY transitions DESC, from_path, to_path) AS rank FROM g
), n AS (
  SELECT account_id, count(*) FILTER (WHERE corrected_merchant IS NOT NULL AND corrected_merchant IS DISTINCT FROM description) AS renames
  FROM c GROUP BY ALL
)
SELECT r.account_id, from_path, to_path, transitions::BIGINT AS transitions, CAST(rank AS INTEGER) AS rank, n.renames::BIGINT AS renames
FROM r LEFT JOIN n USING (account_id) WHERE rank <= 5
"""

REVIEW_VALIDATION_SQL = f"""
WITH f AS (
  SELECT seq, account_id, description_raw,
    CASE WHEN {_ACT} = 'corrected' THEN corrected_category ELSE category_name END AS p,
    CASE WHEN {_ACT} = 'corrected' THEN corrected_subcategory ELSE subcategory_name END AS l
  FROM review_feedback
), i AS (
  SELECT seq, account_id, list_filter([
    CASE WHEN p IS NULL OR p NOT IN (SELECT category_name FROM category_tree) THEN 'unknown_parent' END,
    CASE WHEN p IN (SELECT category_name FROM category_tree)
          AND NOT EXISTS (SELECT 1 FROM category_tree t WHERE t.category_name = f.p AND t.subcategory_name = f.l) THEN 'bad_leaf' END,
    CASE WHEN coalesce(contains(upper(description_raw), 'LODGING'), false) AND NOT coalesce(l = 'Hotel', false) THEN 'lodging_hint' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM f
)
SELECT * FROM i WHERE len(issues) > 0
"""


def _queue_rows(rules) -> str:
    """The review queue with its order columns, over the import results."""
    return f"""
    WITH r AS ({statement_import_sql(rules)}),
    lines AS (SELECT DISTINCT ON (source_file, row_no) source_file, row_no, file_ts FROM statement_lines),
    q AS (
      SELECT r.*, lines.file_ts FROM r JOIN lines USING (source_file, row_no) WHERE r.status <> 'error'
      QUALIFY row_number() OVER (PARTITION BY r.account_id, r.description ORDER BY lines.file_ts, r.source_file, r.row_no) = 1
    )
    SELECT account_id, description, description_raw, date, amount, '' AS expected_merchant, category_name,
           category_name AS expected_category, subcategory_name, subcategory_name AS expected_subcategory,
           file_ts, source_file, row_no
    FROM q WHERE lower({trim('description')}) NOT IN (SELECT lower({trim('merchant_key')}) FROM merchant_lookup)
      OR description IS NULL
    """


def review_queue_sql(rules) -> str:
    return f"""
    SELECT account_id, description, description_raw, date, amount, expected_merchant, category_name, expected_category,
           subcategory_name, expected_subcategory
    FROM ({_queue_rows(rules)})
    """


def review_pending_batch_sql(rules, start_index: int = 0, batch_size: int = 50) -> str:
    return f"""
    WITH q AS (
      SELECT * FROM ({_queue_rows(rules)})
      QUALIFY row_number() OVER (PARTITION BY account_id, expected_merchant, description_raw ORDER BY file_ts, source_file, row_no) = 1
    ), p AS (
      SELECT q.* FROM q WHERE NOT EXISTS (
        SELECT 1 FROM review_feedback f WHERE f.account_id = q.account_id AND f.description_raw = q.description_raw)
    ), n AS (
      SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY file_ts, source_file, row_no) - 1 AS position FROM p
    )
    SELECT account_id, description_raw, description, position::BIGINT AS position FROM n
    WHERE position >= {start_index} AND position < {start_index + batch_size}
    """


def review_archive_sql(rules) -> str:
    return f"""
    SELECT q.account_id, q.description, q.description_raw,
      CASE WHEN EXISTS (SELECT 1 FROM review_feedback f WHERE f.account_id = q.account_id AND f.description_raw = q.description_raw
                        AND lower({trim('f.action')}) IN ('approved', 'corrected')) THEN 'archive' ELSE 'queue' END AS destination
    FROM ({_queue_rows(rules)}) q
    """


def review_stats_sql(rules) -> str:
    return f"""
    WITH f AS (
      SELECT account_id, count(*) FILTER (WHERE {_ACT} = 'approved') AS approved,
             count(*) FILTER (WHERE {_ACT} = 'corrected') AS corrected, count(*) FILTER (WHERE {_ACT} = 'skipped') AS skipped
      FROM review_feedback GROUP BY ALL
    ), q AS (
      SELECT account_id, count(*) AS queue_rows, count(DISTINCT description) AS queue_merchants FROM ({_queue_rows(rules)}) GROUP BY ALL
    ), l AS (
      SELECT account_id, list(seq ORDER BY seq DESC) AS last_corrections FROM (
        SELECT account_id, seq FROM review_feedback WHERE {_ACT} = 'corrected'
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) <= 5
      ) GROUP BY ALL
    )
    SELECT coalesce(f.account_id, q.account_id) AS account_id, coalesce(approved, 0)::BIGINT AS approved,
      coalesce(corrected, 0)::BIGINT AS corrected, coalesce(skipped, 0)::BIGINT AS skipped,
      (coalesce(approved, 0) + coalesce(corrected, 0))::BIGINT AS reviewed, coalesce(queue_rows, 0)::BIGINT AS queue_rows,
      coalesce(queue_merchants, 0)::BIGINT AS queue_merchants, coalesce(l.last_corrections, []::BIGINT[]) AS last_corrections
    FROM f FULL JOIN q ON f.account_id = q.account_id LEFT JOIN l ON l.account_id = coalesce(f.account_id, q.account_id)
    """


MERCHANT_REVIEW_CYCLE_SQL = f"""
SELECT merchant_key, canonical_name, category, subcategory, change FROM ({APPLY_REVIEW_FEEDBACK_SQL})
"""
