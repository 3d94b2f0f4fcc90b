"""Plain SQL statements of the shipped-rule results, one per rule.

They state what each rule returns in ordinary set-based SQL over the same
tables (registered as views under their names) and serve as an independent
check of the shared-scan plans, which compute the same rows differently.
"""

LARGE_CASH_DAILY_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
agg AS (
  SELECT t.account_id, count(*) AS txn_count, sum(t.amount) AS total
  FROM mst_txn t, d
  WHERE t.posting_date = d.d AND t.txn_type IN (SELECT txn_type FROM ref_txn_type WHERE is_cash = 'Y')
  GROUP BY t.account_id)
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type, agg.txn_count, agg.total
FROM agg JOIN mst_account a USING (account_id)
WHERE agg.total >= 10000.01
"""

STRUCTURING_CASH_DEPOSITS_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
agg AS (
  SELECT t.account_id, count(*) AS txn_count, sum(t.amount) AS total, max(t.posting_date) AS last_day
  FROM mst_txn t, d
  WHERE t.txn_type = 'CASH_DEPOSIT' AND t.amount >= 3000 AND t.amount < 10000
    AND t.posting_date BETWEEN d.d - 4 AND d.d
  GROUP BY t.account_id)
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type, agg.txn_count, agg.total
FROM agg JOIN mst_account a USING (account_id), d
WHERE a.product_type = 'DEPOSIT' AND agg.last_day = d.d AND agg.txn_count >= 3 AND agg.total >= 10000
"""

CARD_CASH_ADVANCE_VELOCITY_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
agg AS (
  SELECT t.account_id, count(*) AS txn_count, sum(t.amount) AS total, max(t.posting_date) AS last_day
  FROM mst_txn t, d
  WHERE t.txn_type = 'CARD_CASH_ADVANCE' AND t.posting_date BETWEEN d.d - 6 AND d.d
  GROUP BY t.account_id)
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type, agg.txn_count, agg.total
FROM agg JOIN mst_account a USING (account_id), d
WHERE a.product_type = 'CARD' AND agg.last_day = d.d AND agg.txn_count >= 3 AND agg.total >= 1500
"""

RAPID_MOVEMENT_OF_FUNDS_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
w AS (
  SELECT t.account_id, t.posting_date, t.amount,
    (t.direction = 'CREDIT' AND t.txn_type IN ('ACH_CREDIT', 'WIRE_IN', 'CHECK_DEPOSIT', 'CASH_DEPOSIT')) AS is_in,
    (t.direction = 'DEBIT' AND t.txn_type IN ('WIRE_OUT', 'ACH_DEBIT', 'CASH_WITHDRAWAL')) AS is_out,
    t.posting_date = d.d AS on_d
  FROM mst_txn t, d
  WHERE t.posting_date BETWEEN d.d - 2 AND d.d),
agg AS (
  SELECT account_id,
    sum(amount) FILTER (WHERE is_in) AS total_in,
    sum(amount) FILTER (WHERE is_out) AS total_out,
    count(*) FILTER (WHERE (is_in OR is_out) AND on_d) AS on_d_rows
  FROM w GROUP BY account_id)
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type, agg.total_in, agg.total_out,
  round(agg.total_out * 100 / agg.total_in, 1) AS out_pct
FROM agg JOIN mst_account a USING (account_id)
WHERE a.product_type = 'DEPOSIT' AND agg.on_d_rows > 0 AND agg.total_in >= 10000
  AND agg.total_out IS NOT NULL AND agg.total_out * 100 >= agg.total_in * 80
"""

CREDIT_BALANCE_REFUND_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
th AS (
  SELECT t.account_id, sum(t.amount) AS then_total, max(t.txn_ts) AS t
  FROM mst_txn t, d
  WHERE t.txn_type = 'CREDIT_BALANCE_REFUND' AND t.posting_date = d.d
  GROUP BY t.account_id),
fi AS (
  SELECT f.account_id, sum(f.amount) AS first_total
  FROM mst_txn f JOIN th USING (account_id), d
  WHERE f.txn_type = 'CARD_PAYMENT' AND f.direction = 'CREDIT'
    AND f.posting_date BETWEEN d.d - 30 AND d.d AND f.txn_ts < th.t
  GROUP BY f.account_id)
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type, fi.first_total, th.then_total,
  round(th.then_total * 100 / fi.first_total, 1) AS then_pct_of_first
FROM th JOIN fi USING (account_id) JOIN mst_account a USING (account_id)
WHERE a.product_type = 'CARD' AND fi.first_total >= 1000 AND th.then_total >= 1000
  AND th.then_total * 100 >= fi.first_total * 50
"""

LOAN_EARLY_PAYOFF_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
th AS (
  SELECT t.account_id, sum(t.amount) AS then_total, max(t.txn_ts) AS t
  FROM mst_txn t, d
  WHERE t.txn_type = 'LOAN_PAYOFF' AND t.posting_date = d.d
  GROUP BY t.account_id),
fi AS (
  SELECT f.account_id, sum(f.amount) AS first_total
  FROM mst_txn f JOIN th USING (account_id), d
  WHERE f.txn_type = 'LOAN_DISBURSEMENT' AND f.posting_date BETWEEN d.d - 90 AND d.d AND f.txn_ts < th.t
  GROUP BY f.account_id)
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type, fi.first_total, th.then_total,
  round(th.then_total * 100 / fi.first_total, 1) AS then_pct_of_first
FROM th JOIN fi USING (account_id) JOIN mst_account a USING (account_id)
WHERE a.product_type = 'LOAN' AND fi.first_total >= 1000 AND th.then_total >= 1000
  AND th.then_total * 100 >= fi.first_total * 50
"""

DORMANT_DEPOSIT_REACTIVATION_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
today AS (
  SELECT t.account_id, sum(t.amount) AS total FROM mst_txn t, d WHERE t.posting_date = d.d GROUP BY t.account_id),
recent AS (
  SELECT DISTINCT t.account_id FROM mst_txn t, d WHERE t.posting_date BETWEEN d.d - 180 AND d.d - 1),
last AS (
  SELECT t.account_id, max(t.posting_date) AS last_activity FROM mst_txn t, d
  WHERE t.posting_date < d.d GROUP BY t.account_id)
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type, today.total, last.last_activity
FROM today JOIN mst_account a USING (account_id) LEFT JOIN last USING (account_id), d
WHERE a.product_type = 'DEPOSIT' AND a.open_date < d.d - 180 AND today.total >= 5000
  AND a.account_id NOT IN (SELECT account_id FROM recent)
"""

DEBIT_SPIKE_VS_BASELINE_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
x AS (
  SELECT t.account_id,
    sum(t.amount) FILTER (WHERE t.posting_date = d.d) AS today,
    sum(t.amount) FILTER (WHERE t.posting_date < d.d) AS base,
    count(DISTINCT t.posting_date) FILTER (WHERE t.posting_date < d.d) AS active
  FROM mst_txn t, d
  WHERE t.direction = 'DEBIT' AND t.posting_date BETWEEN d.d - 30 AND d.d
  GROUP BY t.account_id)
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type, x.today,
  round(x.base / 30, 2) AS baseline_daily_average, round(x.today * 30 / x.base, 1) AS ratio,
  x.active AS baseline_active_days
FROM x JOIN mst_account a USING (account_id)
WHERE x.today IS NOT NULL AND x.base IS NOT NULL AND x.active >= 5 AND x.today >= 5000
  AND x.today * 30 >= 5 * x.base
"""

NEW_COUNTERPARTY_COUNTRY_SQL = """
WITH d AS (SELECT max(posting_date) AS d FROM mst_txn),
base AS (
  SELECT t.account_id, t.counterparty_country, t.posting_date FROM mst_txn t, d
  WHERE t.posting_date BETWEEN d.d - 30 AND d.d - 1),
act AS (SELECT account_id FROM base GROUP BY account_id HAVING count(DISTINCT posting_date) >= 5),
nr AS (
  SELECT t.account_id, t.counterparty_country, t.amount FROM mst_txn t, d
  WHERE t.posting_date = d.d AND t.txn_type = 'WIRE_OUT' AND t.amount >= 1000
    AND t.counterparty_country IS NOT NULL AND trim(t.counterparty_country) <> ''
    AND NOT EXISTS (SELECT 1 FROM base b WHERE b.account_id = t.account_id
                    AND b.counterparty_country = t.counterparty_country)
    AND t.account_id IN (SELECT account_id FROM act))
SELECT a.account_id, a.primary_customer_id AS customer_id, a.product_type,
  list_sort(list(DISTINCT nr.counterparty_country)) AS new_values, count(*) AS txn_count, sum(nr.amount) AS total
FROM nr JOIN mst_account a USING (account_id)
GROUP BY a.account_id, a.primary_customer_id, a.product_type
"""
