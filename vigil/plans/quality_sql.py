"""Plain SQL statements of the staged-batch checks, for independent checks
in DuckDB over the same tables registered as views."""

VALIDATE_CUSTOMER_SQL = """
SELECT batch_id, rule_id, count(*) AS reject_count FROM (
  SELECT batch_id, CASE
    WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'CUS-001'
    WHEN customer_type IS NULL OR customer_type NOT IN ('INDIVIDUAL', 'ORGANIZATION') THEN 'CUS-002'
    WHEN full_name IS NULL OR trim(full_name) = '' THEN 'CUS-003' END AS rule_id
  FROM stg_customer) WHERE rule_id IS NOT NULL
GROUP BY batch_id, rule_id
"""

VALIDATE_ACCOUNT_SQL = """
WITH local AS (
  SELECT batch_id, CASE
    WHEN account_id IS NULL OR trim(account_id) = '' THEN 'ACC-001'
    WHEN product_type IS NULL OR product_type NOT IN ('CARD', 'LOAN', 'DEPOSIT') THEN 'ACC-002'
    WHEN open_date IS NULL THEN 'ACC-004'
    WHEN status IS NULL OR status NOT IN ('ACTIVE', 'DORMANT', 'FROZEN', 'CLOSED') THEN 'ACC-005' END AS rule_id
  FROM stg_account),
orphan AS (
  SELECT a.batch_id, 'ACC-003' AS rule_id FROM stg_account a
  WHERE a.primary_customer_id IS NULL
     OR (NOT EXISTS (SELECT 1 FROM mst_customer m WHERE m.customer_id = a.primary_customer_id)
         AND NOT EXISTS (SELECT 1 FROM stg_customer s WHERE s.batch_id = a.batch_id
                         AND s.customer_id = a.primary_customer_id)))
SELECT batch_id, rule_id, count(*) AS reject_count
FROM (SELECT * FROM local WHERE rule_id IS NOT NULL UNION ALL SELECT * FROM orphan)
GROUP BY batch_id, rule_id
"""

VALIDATE_TXN_SQL = """
WITH t AS (
  SELECT s.*, b.business_date - 1 AS p FROM stg_txn s LEFT JOIN load_batch b USING (batch_id)),
local AS (
  SELECT batch_id, CASE
    WHEN transaction_id IS NULL OR trim(transaction_id) = '' THEN 'TXN-001'
    WHEN txn_ts IS NULL OR posting_date IS NULL THEN 'TXN-003'
    WHEN amount IS NULL OR amount <= 0 THEN 'TXN-004'
    WHEN direction IS NULL OR direction NOT IN ('DEBIT', 'CREDIT') THEN 'TXN-005'
    WHEN currency IS NULL OR trim(currency) = '' THEN 'TXN-007'
    WHEN posting_date IS NOT NULL AND posting_date IS DISTINCT FROM p THEN 'TXN-010' END AS rule_id
  FROM t),
cross_rules AS (
  SELECT batch_id, 'TXN-002' AS rule_id FROM t
  WHERE account_id IS NULL
     OR (NOT EXISTS (SELECT 1 FROM mst_account m WHERE m.account_id = t.account_id)
         AND NOT EXISTS (SELECT 1 FROM stg_account a WHERE a.batch_id = t.batch_id AND a.account_id = t.account_id))
  UNION ALL
  SELECT batch_id, 'TXN-006' FROM t
  WHERE txn_type IS NULL OR txn_type NOT IN (SELECT txn_type FROM ref_txn_type)
  UNION ALL
  SELECT batch_id, 'TXN-008' FROM t
  WHERE transaction_id IS NOT NULL AND (
    SELECT count(*) FROM stg_txn d WHERE d.batch_id = t.batch_id AND d.transaction_id = t.transaction_id) > 1
  UNION ALL
  SELECT batch_id, 'TXN-009' FROM t
  WHERE EXISTS (SELECT 1 FROM mst_txn m WHERE m.transaction_id = t.transaction_id
                AND m.posting_date >= t.p - 3 AND m.posting_date < t.p))
SELECT batch_id, rule_id, count(*) AS reject_count
FROM (SELECT * FROM local WHERE rule_id IS NOT NULL UNION ALL SELECT * FROM cross_rules)
GROUP BY batch_id, rule_id
"""

VOLUME_CHECK_SQL = """
WITH loaded AS (SELECT batch_id, business_date FROM load_batch WHERE status = 'LOADED'),
staged AS (SELECT batch_id, count(*) AS n FROM stg_txn GROUP BY batch_id),
trail AS (
  SELECT l.batch_id, count(t.batch_id) AS trailing_days, avg(t.txn_promoted_cnt) AS trailing_avg
  FROM loaded l LEFT JOIN load_batch t
    ON t.status IN ('PROMOTED', 'CLEANED') AND t.business_date >= l.business_date - 7
   AND t.business_date < l.business_date
  GROUP BY l.batch_id)
SELECT l.batch_id, coalesce(s.n, 0) AS staged_txn, tr.trailing_days, tr.trailing_avg,
  CASE WHEN tr.trailing_days < 3 OR tr.trailing_avg IS NULL OR tr.trailing_avg <= 0 THEN 'QUIET'
       WHEN coalesce(s.n, 0) * 100 < tr.trailing_avg * 50 THEN 'FAIL'
       WHEN coalesce(s.n, 0) * 100 > tr.trailing_avg * 200 THEN 'WARN'
       ELSE 'PASS' END AS verdict
FROM loaded l LEFT JOIN staged s USING (batch_id) JOIN trail tr USING (batch_id)
"""
