"""Plain SQL statements of the delivery views and ledger reports, for
independent checks in DuckDB over the same tables registered as views."""

CONTROL_TOTALS_SQL = """
WITH per_rule AS (
  SELECT delivery_id, rule_code, count(*) AS n FROM alert WHERE delivery_id IS NOT NULL
  GROUP BY delivery_id, rule_code),
per_delivery AS (
  SELECT delivery_id, sum(n) AS alert_count,
    '{' || string_agg('"' || rule_code || '":' || n, ',' ORDER BY rule_code) || '}' AS rule_counts
  FROM per_rule GROUP BY delivery_id),
ids AS (
  SELECT delivery_id, sha256(string_agg(CAST(alert_id AS VARCHAR), ',' ORDER BY alert_id)) AS checksum
  FROM alert WHERE delivery_id IS NOT NULL GROUP BY delivery_id)
SELECT d.delivery_id, coalesce(p.alert_count, 0) AS alert_count, coalesce(p.rule_counts, '{}') AS rule_counts,
  coalesce(i.checksum, sha256('')) AS checksum
FROM alert_delivery d LEFT JOIN per_delivery p USING (delivery_id) LEFT JOIN ids i USING (delivery_id)
"""

PAGE_ALERTS_SQL = """
SELECT delivery_id, alert_id, rule_code, account_id, page_rank FROM (
  SELECT a.delivery_id, a.alert_id, a.rule_code, a.account_id,
    row_number() OVER (PARTITION BY a.delivery_id ORDER BY a.alert_id) AS page_rank
  FROM alert a JOIN alert_delivery d USING (delivery_id)
  WHERE d.status IN ('READY', 'MISMATCH') AND a.handed_off_ts IS NULL AND a.alert_id > 0)
WHERE page_rank <= 25
"""

OPS_BACKLOG_SQL = """
SELECT a.business_date, count(*) AS pending, min(a.created_ts) AS oldest_created_ts
FROM alert a JOIN alert_delivery d USING (delivery_id)
WHERE d.status IN ('READY', 'MISMATCH') AND a.handed_off_ts IS NULL
GROUP BY a.business_date
"""

INGEST_DEDUP_SQL = """
SELECT DISTINCT a.alert_id, a.delivery_id, a.rule_code, a.account_id, a.business_date
FROM alert a JOIN alert_delivery d USING (delivery_id)
WHERE d.status IN ('READY', 'MISMATCH') AND a.handed_off_ts IS NULL
"""

CALENDAR_GAPS_SQL = """
WITH span AS (SELECT min(posting_date) AS lo, max(posting_date) AS hi FROM mst_txn)
SELECT CAST(g.d AS DATE) AS posting_date
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS g(d)
WHERE CAST(g.d AS DATE) NOT IN (SELECT DISTINCT posting_date FROM mst_txn)
"""

EXPIRED_POSTING_DAYS_SQL = """
SELECT posting_date, count(*) AS rows FROM mst_txn WHERE posting_date < DATE '2025-08-30' GROUP BY posting_date
"""

BATCH_STATUS_FOLD_SQL = """
SELECT business_date,
  min(batch_id) FILTER (WHERE status IN ('PROMOTED', 'CLEANED')) AS live_batch_id,
  count(*) FILTER (WHERE status IN ('PROMOTED', 'CLEANED')) AS live_count,
  coalesce(list_sort(list(batch_id) FILTER (WHERE status = 'SUPERSEDED')), []) AS superseded,
  coalesce(list_sort(list(batch_id) FILTER (WHERE status = 'FAILED')), []) AS failed,
  coalesce(list_sort(list(batch_id) FILTER (WHERE status IN ('LOADING', 'LOADED', 'PROMOTING'))), []) AS pending
FROM load_batch GROUP BY business_date
"""

PUBLISHED_DELIVERIES_SQL = """
WITH ids AS (
  SELECT delivery_id, count(*) AS n, sha256(string_agg(CAST(alert_id AS VARCHAR), ',' ORDER BY alert_id)) AS c
  FROM alert WHERE delivery_id IS NOT NULL GROUP BY delivery_id)
SELECT d.delivery_id, d.business_date, d.revision, d.status, d.ready_ts, coalesce(i.n, 0) AS alert_count,
  coalesce(i.c, sha256('')) AS checksum
FROM alert_delivery d LEFT JOIN ids i USING (delivery_id) WHERE d.status <> 'OPEN'
"""

UPSERT_ACCOUNTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY stg_id DESC) AS r
                 FROM stg_account WHERE batch_id = 'B20261001-01') WHERE r = 1)
SELECT m.account_id, m.primary_customer_id, m.product_type, m.product_subtype, m.status, m.open_date, m.close_date,
  m.currency, m.branch_code, m.credit_limit, m.batch_id, m.created_ts, m.updated_ts
FROM mst_account m WHERE m.account_id NOT IN (SELECT account_id FROM latest)
UNION ALL
SELECT l.account_id, l.primary_customer_id, l.product_type, l.product_subtype, l.status, l.open_date, l.close_date,
  l.currency, l.branch_code, l.credit_limit, 'B20261001-01', coalesce(m.created_ts, TIMESTAMP '2026-10-02 09:00:00'),
  TIMESTAMP '2026-10-02 09:00:00'
FROM latest l LEFT JOIN mst_account m USING (account_id)
"""

CASE_FILES_SQL = """
SELECT a.customer_id,
  row_number() OVER (PARTITION BY a.customer_id ORDER BY t.txn_ts, t.transaction_id, t.posting_date) AS position,
  t.transaction_id, t.posting_date, t.txn_ts, t.account_id, t.txn_type, t.direction, t.amount, t.currency, t.counterparty_name,
  list_sort(list(DISTINCT a.alert_id)) AS alert_ids, list_sort(list(DISTINCT a.rule_code)) AS rule_codes
FROM alert a JOIN alert_delivery d USING (delivery_id) JOIN alert_txn l USING (alert_id)
JOIN mst_txn t ON t.transaction_id = l.transaction_id AND t.posting_date = l.posting_date
WHERE d.status IN ('READY', 'CONFIRMED', 'MISMATCH')
GROUP BY a.customer_id, t.transaction_id, t.posting_date, t.txn_ts, t.account_id, t.txn_type, t.direction, t.amount, t.currency,
  t.counterparty_name
"""
