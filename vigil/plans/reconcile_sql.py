"""Plain SQL statements of the case-system folds and ledger reports, for
independent checks in DuckDB over the same tables registered as views."""

REJECT_NOTICES_SQL = """
WITH req AS (
  SELECT * FROM consumer_action WHERE kind = 'REJECT' AND reason IS NOT NULL AND trim(reason) <> ''),
items AS (
  SELECT DISTINCT r.action_id, a.delivery_id, a.alert_id
  FROM req r, unnest(r.alert_ids) AS u(alert_id) JOIN alert a ON a.alert_id = u.alert_id
  WHERE a.delivery_id IS NOT NULL)
SELECT i.action_id, i.delivery_id, CAST(count(*) AS INTEGER) AS alert_count, left(r.reason, 400) AS reason,
  r.action_ts AS rejected_ts, r.actor AS rejected_by
FROM items i JOIN req r USING (action_id)
GROUP BY i.action_id, i.delivery_id, r.reason, r.action_ts, r.actor
"""

RESOLVE_REJECTIONS_SQL = """
WITH notices AS (
  SELECT DISTINCT r.action_id FROM consumer_action r, unnest(r.alert_ids) AS u(alert_id)
  JOIN alert a ON a.alert_id = u.alert_id
  WHERE r.kind = 'REJECT' AND r.reason IS NOT NULL AND trim(r.reason) <> '' AND a.delivery_id IS NOT NULL),
res AS (
  SELECT c.*, CASE
    WHEN resolution IS NULL OR resolution NOT IN ('FIXED_REREAD', 'HANDLED_MANUALLY') THEN 'BAD_ACTION'
    WHEN note IS NULL OR trim(note) = '' THEN 'NOTE_REQUIRED'
    WHEN ref_action_id NOT IN (SELECT action_id FROM notices) OR ref_action_id IS NULL THEN 'UNKNOWN_NOTICE'
    END AS problem
  FROM consumer_action c WHERE kind = 'RESOLVE'),
ranked AS (
  SELECT *, sum(CASE WHEN problem IS NULL THEN 1 ELSE 0 END)
    OVER (PARTITION BY ref_action_id ORDER BY action_ts, action_id ROWS UNBOUNDED PRECEDING) AS k
  FROM res)
SELECT action_id, ref_action_id,
  coalesce(problem, CASE WHEN k = 1 THEN 'RESOLVED' ELSE 'ALREADY_RESOLVED' END) AS outcome
FROM ranked
"""

ACK_ALERTS_SQL = """
WITH acks AS (SELECT action_id, action_ts, alert_ids FROM consumer_action WHERE kind = 'ACK'),
listed AS (
  SELECT DISTINCT a.action_id, a.action_ts, u.alert_id FROM acks a, unnest(a.alert_ids) AS u(alert_id)),
first_ack AS (
  SELECT l.alert_id, arg_min(l.action_id, (l.action_ts, l.action_id)) AS action_id
  FROM listed l JOIN alert al ON al.alert_id = l.alert_id
  WHERE al.handed_off_ts IS NULL GROUP BY l.alert_id)
SELECT a.action_id, count(f.alert_id) AS newly_marked
FROM acks a LEFT JOIN first_ack f USING (action_id) GROUP BY a.action_id
"""

OPS_FAILURES_SQL = """
SELECT 'BATCH' AS kind, batch_id AS ref, business_date, error_msg AS message
FROM load_batch WHERE status = 'FAILED' AND registered_ts >= TIMESTAMP '2026-09-25 09:00:00'
"""

UPSERT_CUSTOMERS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY stg_id DESC) AS r
                 FROM stg_customer WHERE batch_id = 'B20261001-01') WHERE r = 1)
SELECT m.customer_id, m.customer_type, m.full_name, m.birth_or_formation_dt, m.customer_since, m.country_code,
  m.state_code, m.status, m.batch_id, m.created_ts, m.updated_ts
FROM mst_customer m WHERE m.customer_id NOT IN (SELECT customer_id FROM latest WHERE customer_id IS NOT NULL)
UNION ALL
SELECT l.customer_id, l.customer_type, l.full_name, l.birth_or_formation_dt, l.customer_since, l.country_code,
  l.state_code, l.status, 'B20261001-01', coalesce(m.created_ts, TIMESTAMP '2026-10-02 09:00:00'),
  TIMESTAMP '2026-10-02 09:00:00'
FROM latest l LEFT JOIN mst_customer m USING (customer_id)
"""
