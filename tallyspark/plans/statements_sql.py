"""Reference SQL (DuckDB dialect) for the statement jobs, over the tables registered as views.

Dates written without a year take 2025, the jobs' default.
"""

from __future__ import annotations

from tallyspark.plans.feed_sql import _WS, trim

DEFAULT_YEAR = 2025


def title(x: str) -> str:
    """Upper-case a letter that follows a non-letter, lower-case the others."""
    runs = f"regexp_extract_all(lower({x}), '\\p{{L}}+|\\P{{L}}+')"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform({runs}, lambda r: upper(r[1]) || r[2:]), '') END"


def clean_merchant(x: str) -> str:
    s = trim(x)
    for p in ("SP" + _WS + "+", "GglPay" + _WS + "+", "PayPal" + _WS + "*\\*" + _WS + "*", "SQ" + _WS + "*\\*" + _WS + "*"):
        s = f"regexp_replace({s}, '(?i)^{p}', '')"
    s = trim(s)
    s = f"regexp_replace({s}, '(?s){_WS}{{2,}}.*$', '')"
    s = trim(s)
    s = f"regexp_replace({s}, '{_WS}*(\\(\\d{{3}}\\)|\\b\\d{{3}}[- ]){_WS}?\\d{{3}}-\\d{{4}}$', '')"
    s = f"regexp_replace({s}, '{_WS}+[A-Z]{{2}}$', '')"
    s = f"regexp_replace({trim(s)}, '{_WS}+', ' ', 'g')"
    return title(s)


def _date(x: str) -> str:
    s = trim(x)

    def iso(y: str, m: str, d: str) -> str:
        return f"TRY_CAST(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE)"

    mdy4, isod, mdy2, md = (
        "^(\\d{1,2})/(\\d{1,2})/(\\d{4})$",
        "^(\\d{4})-(\\d{1,2})-(\\d{1,2})$",
        "^(\\d{1,2})/(\\d{1,2})/(\\d{2})$",
        "^(\\d{1,2})/(\\d{1,2})$",
    )

    def g(p: str, i: int) -> str:
        return f"regexp_extract({s}, '{p}', {i})"

    return f"""CASE
      WHEN regexp_matches({s}, '{mdy4}') THEN {iso(g(mdy4, 3), g(mdy4, 1), g(mdy4, 2))}
      WHEN regexp_matches({s}, '{isod}') THEN {iso(g(isod, 1), g(isod, 2), g(isod, 3))}
      WHEN regexp_matches({s}, '{mdy2}') THEN {iso("'20' || " + g(mdy2, 3), g(mdy2, 1), g(mdy2, 2))}
      WHEN regexp_matches({s}, '{md}') THEN {iso(f"'{DEFAULT_YEAR}'", g(md, 1), g(md, 2))}
    END"""


def _amount(x: str) -> str:
    s = f"regexp_replace({x}, '{_WS}|\\$|,', '', 'g')"
    signed = f"CASE WHEN regexp_matches({s}, '^\\(.*\\)$') THEN '-' || regexp_extract({s}, '^\\((.*)\\)$', 1) ELSE {s} END"
    return f"CASE WHEN {x} IS NULL OR {s} = '' THEN 0::DECIMAL(18,2) ELSE TRY_CAST({signed} AS DECIMAL(18,2)) END"


def _strict_ref(x: str) -> str:
    d = trim(x)
    for p in ("REF:", "REFERENCE:", "TXN:", "TRANS:", "ID:"):
        d = trim(f"regexp_replace({d}, '(?i)^{p}', '')")
    d = f"regexp_replace({d}, '[^\\p{{L}}\\p{{N}}]', '', 'g')"
    placeholder = f"lower({trim(x)}) IN ('', 'none', 'null', 'nan', 'n/a')"
    return f"CASE WHEN {x} IS NULL OR {placeholder} OR length({d}) < 8 THEN NULL ELSE {d} END"


def _import_ref(x: str) -> str:
    d = trim(x)
    return f"CASE WHEN {d} IS NULL OR {d} = '' OR lower({d}) = 'nan' THEN NULL ELSE regexp_replace({d}, '^[''\"]+|[''\"]+$', '', 'g') END"


CONFORM_SQL = f"""
WITH d AS (SELECT DISTINCT ON (source_file, row_no) * FROM statement_lines),
b AS (
  SELECT *, lower(string_split(source_file, '/')[-2]) AS bank,
         lower(regexp_extract(source_file, '\\.([^./]*)$', 1)) AS ext FROM d
), c AS (
  SELECT *,
    CASE WHEN bank = 'bofa' THEN payee WHEN bank = 'amex' THEN description ELSE coalesce(description, payee) END AS desc_,
    CASE WHEN bank = 'bofa' THEN reference_number WHEN bank = 'amex' THEN extended_details
         ELSE coalesce(extended_details, reference_number) END AS detail,
    {_amount('amount')} AS amt
  FROM b
)
SELECT account_id, source_file, row_no, bank, {_date('posted_date')} AS date, desc_ AS description, detail, category,
  amt AS amount, {_strict_ref('detail')} AS cc_reference_id,
  CASE WHEN bank IS NULL OR bank NOT IN ('amex', 'bofa') THEN 'unknown_bank' WHEN ext NOT IN ('csv', 'txt') THEN 'bad_extension'
       WHEN amt IS NULL THEN 'bad_amount' END AS reason,
  {_import_ref('detail')} AS import_ref, file_ts
FROM c
"""

STATEMENT_CONFORM_SQL = f"""
SELECT account_id, source_file, row_no, bank, date, description, detail, category, amount, cc_reference_id, reason
FROM ({CONFORM_SQL})
"""

_PAYMENT = "(?i)\\bAUTOPAY\\b|PAYMENT\\s*-\\s*THANK\\s+YOU|POINTS\\s+FOR\\s+AMEX"

NOISE_SQL = f"""
SELECT *, CASE
  WHEN date IS NULL THEN 'null_date'
  WHEN bank = 'amex' AND (category IS NULL OR category IN ('', 'None', 'null', 'nan')) THEN 'blank_category'
  WHEN coalesce(contains(lower(description), 'fees & adjustments'), false) THEN 'fee'
  WHEN coalesce(regexp_matches(description, '{_PAYMENT}'), false) THEN 'payment'
END AS drop_reason
FROM ({CONFORM_SQL}) WHERE reason IS NULL
"""

STATEMENT_NOISE_FILTER_SQL = f"SELECT source_file, row_no, drop_reason FROM ({NOISE_SQL})"

KEPT_SQL = f"""
WITH k AS (
  SELECT *, bank = 'amex' AND amount < 0 AS credit,
    lower(coalesce(description, '')) || ' ' || lower(coalesce(category, '')) AS t
  FROM ({NOISE_SQL}) WHERE drop_reason IS NULL
)
SELECT * EXCLUDE (credit, t, amount), abs(amount)::DECIMAL(18,2) AS amount, coalesce(credit, false) AS is_credit,
  coalesce(credit AND NOT regexp_matches(t, 'payment|autopay|thank you|settle')
           AND regexp_matches(t, 'refund|credit|return|reversal|chargeback'), false) AS is_refund,
  {clean_merchant('description')} AS merchant
FROM k
"""

FLAG_STATEMENT_CREDITS_SQL = f"SELECT source_file, row_no, amount, is_credit, is_refund FROM ({KEPT_SQL})"

CLEAN_MERCHANTS_SQL = f"""
WITH r AS (
  SELECT DISTINCT CASE WHEN lower(string_split(source_file, '/')[-2]) = 'bofa' THEN payee
                       WHEN lower(string_split(source_file, '/')[-2]) = 'amex' THEN description
                       ELSE coalesce(description, payee) END AS raw_description
  FROM statement_lines
)
SELECT raw_description, {clean_merchant('raw_description')} AS merchant FROM r
"""

_SLUG_WORDS = "inc|llc|ltd|co|corp|company|the"


def slug(x: str) -> str:
    s = f"regexp_replace(lower({x}), '\\b({_SLUG_WORDS})\\b', '', 'g')"
    s = f"regexp_replace({s}, '[^a-z0-9]+', '-', 'g')"
    s = f"regexp_replace({s}, '-{{2,}}', '-', 'g')"
    return f"coalesce(regexp_replace({s}, '^-+|-+$', '', 'g'), '')"


IMPORT_IDS_SQL = f"""
WITH a AS (
  SELECT source_file, row_no, date, amount, {slug(clean_merchant('description'))} AS slug
  FROM ({CONFORM_SQL}) WHERE reason IS NULL AND date IS NOT NULL
)
SELECT source_file, row_no, slug,
  sha256(strftime(date, '%Y-%m-%d') || '|' || CAST(CAST(abs(amount) * 100 AS DECIMAL(38,0)) AS VARCHAR) || '|' || slug) AS import_id
FROM a
"""

STATEMENT_SLICE_SQL = f"""
SELECT source_file, row_no, (row_number() OVER (PARTITION BY source_file ORDER BY row_no) - 1)::BIGINT AS position
FROM ({NOISE_SQL}) WHERE drop_reason IS NULL
"""

LATE_LINE_REPORT_SQL = f"""
WITH a AS (
  SELECT account_id, bank, date_diff('day', date, CAST(file_ts AS DATE)) AS gap
  FROM ({CONFORM_SQL}) WHERE reason IS NULL AND date IS NOT NULL
)
SELECT account_id, bank, count(*)::BIGINT AS lines, count(*) FILTER (WHERE gap > 45)::BIGINT AS late_lines,
       CAST(max(gap) FILTER (WHERE gap > 45) AS INTEGER) AS max_days_late
FROM a GROUP BY ALL
"""

STATEMENT_MONTH_COVERAGE_SQL = f"""
WITH m AS (
  SELECT DISTINCT account_id, bank, date_trunc('month', date)::DATE AS m
  FROM ({CONFORM_SQL}) WHERE reason IS NULL AND date IS NOT NULL
), s AS (SELECT account_id, bank, min(m) AS lo, max(m) AS hi FROM m GROUP BY ALL),
a AS (SELECT account_id, bank, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM s)
SELECT account_id, bank, strftime(m, '%Y-%m') AS missing_month FROM a
WHERE (account_id, bank, m) NOT IN (SELECT (account_id, bank, m) FROM m)
"""

REJECT_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM ({CONFORM_SQL})),
n AS (SELECT source_file, row_no, drop_reason FROM ({NOISE_SQL}))
SELECT account_id, coalesce(reason, drop_reason, CASE WHEN import_ref IS NULL THEN 'missing_reference' END, 'kept') AS outcome,
       count(*)::BIGINT AS lines
FROM c LEFT JOIN n USING (source_file, row_no) GROUP BY ALL
"""

UNKNOWN_ISSUER_LABELS_SQL = f"""
SELECT {trim('category')} AS issuer_category, count(*)::BIGINT AS lines, count(DISTINCT account_id)::BIGINT AS accounts
FROM ({NOISE_SQL})
WHERE drop_reason IS NULL AND coalesce({trim('category')}, '') <> ''
  AND {trim('category')} NOT IN (SELECT {trim('issuer_category')} FROM issuer_categories)
GROUP BY ALL
"""

_FIELDS = "category_id, category_name, subcategory_id, subcategory_name"


def _resolve(src: str, parent: str, leaf: str, try_parents: bool) -> str:
    """Add taxonomy ids (r_*) and method to rows of ``src`` for (parent, leaf)."""
    parents = "(SELECT * FROM (VALUES ('Food and drink', 1), ('Transportation', 2), ('Home', 3)) v(p, o))"
    tp = (
        f"""LEFT JOIN (SELECT t.subcategory_name AS l, arg_min(struct_pack({_FIELDS}), v.o) AS s
                       FROM category_tree t JOIN {parents} v ON t.category_name = v.p GROUP BY ALL) tp
             ON s0._p IS NULL AND tp.l = s0._l"""
        if try_parents
        else "LEFT JOIN (SELECT NULL AS l, NULL::STRUCT(category_id INT, category_name VARCHAR, subcategory_id INT, subcategory_name VARCHAR) AS s) tp ON false"
    )
    return f"""
    SELECT s0.*,
      coalesce(ex.s, tp.s, uq.s) AS r,
      CASE WHEN ex.s IS NOT NULL THEN 'path' WHEN tp.s IS NOT NULL THEN 'parent' WHEN uq.s IS NOT NULL THEN 'leaf' ELSE 'none' END AS method
    FROM (SELECT *, {parent} AS _p, {leaf} AS _l FROM ({src})) s0
    LEFT JOIN (SELECT category_name AS p, subcategory_name AS l, struct_pack({_FIELDS}) AS s FROM category_tree) ex
      ON ex.p = s0._p AND ex.l = s0._l
    {tp}
    LEFT JOIN (SELECT subcategory_name AS l, any_value(struct_pack({_FIELDS})) AS s FROM category_tree
               GROUP BY ALL HAVING count(*) = 1) uq ON uq.l = s0._l
    """


def _split_parent(path: str) -> str:
    return f"CASE WHEN strpos({path}, ' > ') > 0 THEN {trim(f'split_part({path}, chr(32) || chr(62) || chr(32), 1)')} END"


def _split_leaf(path: str) -> str:
    rest = f"substr({path}, strpos({path}, ' > ') + 3)"
    return f"CASE WHEN strpos({path}, ' > ') > 0 THEN {trim(rest)} ELSE {trim(path)} END"


RESOLVE_CATEGORY_PATHS_SQL = f"""
WITH p AS (
  SELECT DISTINCT path FROM (
    SELECT category_path AS path FROM issuer_categories
    UNION ALL
    SELECT CASE WHEN category IS NULL THEN subcategory ELSE category || ' > ' || subcategory END FROM merchant_lookup
  ) WHERE path IS NOT NULL
), r AS ({_resolve('SELECT * FROM p', _split_parent('path'), _split_leaf('path'), False)})
SELECT path, r.category_id, r.category_name, r.subcategory_id, r.subcategory_name, method FROM r
"""

_HIT = "STRUCT(category_id INT, category_name VARCHAR, subcategory_id INT, subcategory_name VARCHAR, confidence VARCHAR, matched_in VARCHAR)"

LOOKUP_HITS_SQL = f"""
SELECT key, struct_pack(category_id := r.category_id, category_name := coalesce(r.category_name, category),
    subcategory_id := r.subcategory_id, subcategory_name := coalesce(r.subcategory_name, subcategory),
    confidence := 'high_' || printf('%.2f', coalesce(confidence, 1.0)), matched_in := 'lookup') AS hit
FROM ({_resolve(f"SELECT *, lower({trim('merchant_key')}) AS key FROM merchant_lookup QUALIFY row_number() OVER (PARTITION BY key ORDER BY merchant_key) = 1",
                trim('category'), trim('subcategory'), True)})
"""

ISSUER_HITS_SQL = f"""
SELECT key, any_value(hit) AS hit FROM (
  SELECT {trim('issuer_category')} AS key, struct_pack(category_id := r.category_id,
      category_name := coalesce(r.category_name, _p), subcategory_id := r.subcategory_id,
      subcategory_name := coalesce(r.subcategory_name, _l), confidence := 'high_0.95', matched_in := 'issuer') AS hit
  FROM ({_resolve('SELECT * FROM issuer_categories', _split_parent('category_path'), _split_leaf('category_path'), True)})
) GROUP BY key
"""


def categorize_sql(rules: list[tuple[int, str, int, str, int, str]]) -> str:
    """Categories of kept lines; ``rules`` are the valid (priority, pattern, ids and names) rows."""
    cases = " ".join(
        f"WHEN regexp_matches(lower(coalesce(description, '')), '(?i){p.replace(chr(39), chr(39) * 2)}') "
        f"OR regexp_matches(lower(coalesce(merchant, '')), '(?i){p.replace(chr(39), chr(39) * 2)}') "
        f"THEN struct_pack(category_id := {cid}::INT, category_name := '{cn}', subcategory_id := {sid}::INT, "
        f"subcategory_name := '{sn}', confidence := 'high', matched_in := 'rules')"
        for _, p, cid, cn, sid, sn in sorted(rules)
    )
    rule_hit = f"CASE {cases} END" if rules else f"NULL::{_HIT}"
    default = "(SELECT struct_pack(category_id := category_id, category_name := category_name, subcategory_id := subcategory_id, subcategory_name := subcategory_name, confidence := '{c}', matched_in := '{m}') FROM category_tree WHERE category_name = 'Uncategorized' AND subcategory_name = 'General' LIMIT 1)"
    return f"""
    WITH k AS ({KEPT_SQL}),
    j AS (
      SELECT k.*, lk.hit AS lh, ih.hit AS ih, {rule_hit} AS rh
      FROM k LEFT JOIN ({LOOKUP_HITS_SQL}) lk ON lk.key = lower(k.merchant)
             LEFT JOIN ({ISSUER_HITS_SQL}) ih ON ih.key = {trim('k.category')}
    ), c AS (
      SELECT source_file, row_no, CASE WHEN is_credit THEN {default.format(c='high', m='credit_override')}
        ELSE coalesce(lh, ih, rh, {default.format(c='low', m='default')}) END AS h FROM j
    )
    SELECT source_file, row_no, h.category_id, h.category_name, h.subcategory_id, h.subcategory_name, h.confidence, h.matched_in FROM c
    """


def _dedup_sql(lines: str) -> str:
    from tallyspark.plans.feed_sql import FLAT_SQL, norm_ref

    return f"""
    WITH k AS (SELECT * FROM ({lines})),
    lk AS (SELECT DISTINCT account_id, {norm_ref('cc_reference_id')} AS ref, coalesce(is_refund, false) AS c
           FROM ledger_rows WHERE cc_reference_id IS NOT NULL),
    fk AS (SELECT DISTINCT account_id, {norm_ref('details')} AS ref, is_refund AS c FROM ({FLAT_SQL}))
    SELECT k.*, CASE
        WHEN lk.ref IS NOT NULL THEN 'db_exists'
        WHEN fk.ref IS NOT NULL THEN 'remote_exists'
        WHEN row_number() OVER (PARTITION BY k.account_id, k.import_ref, k.is_credit ORDER BY k.file_ts, k.source_file, k.row_no) = 1 THEN 'added'
        ELSE 'db_exists' END AS status
    FROM k
    LEFT JOIN lk ON lk.account_id = k.account_id AND lk.ref = k.import_ref AND lk.c = k.is_credit
    LEFT JOIN fk ON fk.account_id = k.account_id AND fk.ref = k.import_ref AND fk.c = k.is_credit
    """


IMPORT_DEDUP_STATUS_SQL = f"""
SELECT source_file, row_no, account_id, import_ref AS cc_reference_id, is_credit, status
FROM ({_dedup_sql(f"SELECT * FROM ({KEPT_SQL}) WHERE import_ref IS NOT NULL")})
"""


def statement_import_sql(rules: list[tuple[int, str, int, str, int, str]]) -> str:
    """Import results: categorised, deduped kept lines plus rejected lines as errors."""
    cat = categorize_sql(rules)
    ok = f"SELECT * FROM ({KEPT_SQL}) WHERE import_ref IS NOT NULL"
    bad = f"""
      SELECT account_id, source_file, row_no, date, description, abs(amount)::DECIMAL(18,2) AS amount,
        coalesce(bank = 'amex' AND amount < 0, false) AS is_credit,
        coalesce(bank = 'amex' AND amount < 0
          AND NOT regexp_matches(lower(coalesce(description, '')) || ' ' || lower(coalesce(category, '')), 'payment|autopay|thank you|settle')
          AND regexp_matches(lower(coalesce(description, '')) || ' ' || lower(coalesce(category, '')), 'refund|credit|return|reversal|chargeback'), false) AS is_refund,
        import_ref, coalesce(reason, 'missing_reference') AS error
      FROM (
        SELECT * FROM ({CONFORM_SQL}) WHERE reason IS NOT NULL
        UNION ALL BY NAME
        SELECT * EXCLUDE (drop_reason) FROM ({NOISE_SQL}) WHERE drop_reason IS NULL AND import_ref IS NULL
      )
    """
    return f"""
    WITH s AS ({_dedup_sql(ok)}), c AS ({cat})
    SELECT s.account_id, s.source_file, s.row_no, s.date, s.description AS description_raw, s.merchant AS description,
      s.amount, s.is_credit, s.is_refund, s.import_ref AS cc_reference_id, c.category_id, c.category_name, c.subcategory_id,
      c.subcategory_name, c.confidence, s.status, NULL::VARCHAR AS error
    FROM s JOIN c USING (source_file, row_no)
    UNION ALL
    SELECT account_id, source_file, row_no, date, description, {clean_merchant('description')}, amount, is_credit, is_refund,
      import_ref, NULL::INT, NULL::VARCHAR, NULL::INT, NULL::VARCHAR, NULL::VARCHAR, 'error', error
    FROM ({bad})
    """


def statement_to_ledger_sql(rules: list[tuple[int, str, int, str, int, str]]) -> str:
    """Ledger rows appended for added lines (every column but the generated id)."""
    return f"""
    SELECT r.source_file, r.row_no, r.account_id, r.date, r.description_raw AS merchant, r.description,
      CASE WHEN NOT r.is_credit THEN r.description_raw END AS raw_description,
      (CASE WHEN r.is_credit THEN -abs(r.amount) ELSE abs(r.amount) END)::DECIMAL(18,2) AS amount,
      CASE WHEN NOT r.is_credit THEN abs(r.amount) END::DECIMAL(18,2) AS raw_amount,
      lower(string_split(r.source_file, '/')[-2]) AS source, string_split(r.source_file, '/')[-1] AS ledger_source_file,
      CASE WHEN NOT r.is_credit THEN r.category_name END AS category, CASE WHEN NOT r.is_credit THEN r.subcategory_name END AS subcategory,
      r.category_id, r.subcategory_id, r.is_credit AS is_refund, NOT r.is_credit AS is_shared, NULL::BIGINT AS feed_id,
      r.cc_reference_id, CASE WHEN NOT r.is_credit THEN r.date END AS statement_date, 'cc_reference_id: ' || r.cc_reference_id AS notes
    FROM ({statement_import_sql(rules)}) r WHERE r.status = 'added'
    """


def expense_postings_sql(rules: list[tuple[int, str, int, str, int, str]]) -> str:
    return f"""
    WITH a AS (
      SELECT r.*, u.my_user_id, u.self_user_id FROM ({statement_import_sql(rules)}) r LEFT JOIN account_users u USING (account_id)
      WHERE r.status = 'added' AND NOT r.is_credit AND coalesce(r.subcategory_id, r.category_id) IS NOT NULL
    )
    SELECT source_file, row_no, 'self' AS leg, self_user_id AS user_id, abs(amount)::DECIMAL(18,2) AS paid, 0::DECIMAL(18,2) AS owed,
      CAST(date AS TIMESTAMP) + INTERVAL 12 HOUR AS posted_at, cc_reference_id AS details, coalesce(subcategory_id, category_id) AS category_post_id
    FROM a
    UNION ALL
    SELECT source_file, row_no, 'me', my_user_id, 0::DECIMAL(18,2), abs(amount)::DECIMAL(18,2), CAST(date AS TIMESTAMP) + INTERVAL 12 HOUR,
      cc_reference_id, coalesce(subcategory_id, category_id)
    FROM a
    """


def import_audit_sql(rules: list[tuple[int, str, int, str, int, str]]) -> str:
    return f"""
    WITH f AS (
      SELECT account_id, source_file, any_value(lower(string_split(source_file, '/')[-2])) AS source_type,
             count(DISTINCT row_no) AS attempted, max(file_ts) AS run_ts
      FROM statement_lines GROUP BY ALL
    ), n AS (SELECT source_file, row_no FROM ({NOISE_SQL}) WHERE drop_reason IS NOT NULL),
    r AS (SELECT source_file, row_no, status FROM ({statement_import_sql(rules)})),
    o AS (
      SELECT source_file, count(*) FILTER (WHERE status = 'added') AS imported,
             count(*) FILTER (WHERE status IN ('noise', 'db_exists', 'remote_exists')) AS skipped,
             count(*) FILTER (WHERE status = 'error') AS failed
      FROM (SELECT * FROM r UNION ALL SELECT source_file, row_no, 'noise' FROM n) GROUP BY ALL
    )
    SELECT f.account_id, f.source_file, f.source_type, f.attempted::BIGINT AS records_attempted,
      coalesce(o.imported, 0)::BIGINT AS records_imported, coalesce(o.skipped, 0)::BIGINT AS records_skipped,
      coalesce(o.failed, 0)::BIGINT AS records_failed, f.run_ts
    FROM f LEFT JOIN o USING (source_file)
    """


def uncategorized_backlog_sql(rules: list[tuple[int, str, int, str, int, str]]) -> str:
    return f"""
    WITH c AS ({categorize_sql(rules)}), k AS ({KEPT_SQL})
    SELECT k.account_id, k.merchant, count(*)::BIGINT AS lines, sum(k.amount)::DECIMAL(18,2) AS total,
           min(k.date) AS first_date, max(k.date) AS last_date
    FROM k JOIN c USING (source_file, row_no) WHERE c.matched_in = 'default' GROUP BY ALL
    """

CATEGORIZE_BY_KEYWORD_SQL = f"""
WITH p AS ({RESOLVE_CATEGORY_PATHS_SQL}),
kw AS (
  SELECT lower({trim('m.merchant_key')}) AS keyword,
         arg_min(struct_pack(cid := p.category_id, sid := p.subcategory_id), p.category_id) AS ids
  FROM merchant_lookup m
  JOIN p ON p.path = CASE WHEN m.category IS NULL THEN m.subcategory ELSE m.category || ' > ' || m.subcategory END
  WHERE p.method <> 'none' GROUP BY ALL
), k AS (SELECT source_file, row_no, lower(description) AS d FROM ({NOISE_SQL}) WHERE drop_reason IS NULL),
m AS (
  SELECT k.source_file, k.row_no, kw.keyword, kw.ids FROM k JOIN kw ON kw.keyword <> '' AND contains(k.d, kw.keyword)
  QUALIFY row_number() OVER (PARTITION BY k.source_file, k.row_no ORDER BY length(kw.keyword) DESC, kw.keyword) = 1
)
SELECT source_file, row_no, keyword, ids.cid AS category_id, ids.sid AS subcategory_id FROM m
"""
