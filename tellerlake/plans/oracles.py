"""Reference SQL for the queries whose result plain SQL can state exactly.

Each constant is a DuckDB statement over the raw tables, registered as views
under their own names.  The tests run the Spark query and the statement on
the same files and compare the rows.  The SQL spells the rules out directly
(one CTE per table, window-based de-duplication), which makes it a
deliberately different route to the same result.
"""

from __future__ import annotations

from tellerlake.schemas import RAW_COLUMN_LIMITS

_TXN = r"""
txn AS (
  SELECT transaction_id, transaction_code, account_id, customer_id, branch_id, channel_id,
         CAST(transaction_date AS DATE) AS transaction_date,
         CAST(year(CAST(transaction_date AS DATE)) * 10000 + month(CAST(transaction_date AS DATE)) * 100
              + day(CAST(transaction_date AS DATE)) AS INTEGER) AS date_id,
         CAST(transaction_at AS TIMESTAMP) AS transaction_at, transaction_type,
         CAST(amount AS DECIMAL(18,2)) AS amount,
         CAST(balance_before AS DECIMAL(18,2)) AS balance_before,
         CAST(balance_after AS DECIMAL(18,2)) AS balance_after,
         status, reference_no
  FROM raw_transactions),
ok AS (SELECT * FROM txn WHERE status = 'SUCCESS')"""

_FACT = _TXN + r""",
lab AS (
  SELECT transaction_id, lower(is_fraud) = 'true' AS label_is_fraud, NULLIF(fraud_type, '') AS fraud_type,
         CAST(NULLIF(fraud_score, '') AS DECIMAL(18,4)) AS fraud_score,
         CAST(NULLIF(flagged_at, '') AS TIMESTAMP) AS flagged_at
  FROM raw_fraud_labels),
fact AS (
  SELECT txn.*, coalesce(lab.label_is_fraud, false) AS is_fraud, lab.fraud_type, lab.fraud_score, lab.flagged_at
  FROM txn LEFT JOIN lab USING (transaction_id))"""

_CAL = r"""
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
cal AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(isodow(d) AS INTEGER) AS day_of_week,
         ['Senin','Selasa','Rabu','Kamis','Jumat','Sabtu','Minggu'][isodow(d)] AS day_name,
         isodow(d) >= 6 AS is_weekend,
         d IN (SELECT holiday_date FROM raw_holidays) AS is_holiday
  FROM days)"""

_CUST = r"""
cust AS (
  SELECT customer_id, full_name, segment, branch_id, email, phone,
         CAST(registration_date AS DATE) AS registration_date,
         coalesce(lower(is_active) = 'true', false) AS is_active, credit_score, estimated_salary,
         CASE WHEN credit_score < 580 THEN 'Poor' WHEN credit_score < 670 THEN 'Fair'
              WHEN credit_score < 740 THEN 'Good' WHEN credit_score < 800 THEN 'Very Good'
              ELSE 'Exceptional' END AS credit_score_segment,
         CASE WHEN estimated_salary < 5000000 THEN 'Low' WHEN estimated_salary < 15000000 THEN 'Lower Middle'
              WHEN estimated_salary < 30000000 THEN 'Middle' WHEN estimated_salary < 50000000 THEN 'Upper Middle'
              ELSE 'High' END AS salary_segment
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_line) AS rn
        FROM raw_customers WHERE customer_id IS NOT NULL)
  WHERE rn = 1)"""

_CHAN = r"""
chan AS (SELECT channel_id, channel_name, channel_category, coalesce(lower(is_digital) = 'true', false) AS is_digital
         FROM raw_channels)"""

_ACC = r"""
acc AS (SELECT account_id, account_type, product_name, currency, status, customer_id, branch_id,
               CAST(NULLIF(open_date, '') AS DATE) AS open_date, CAST(NULLIF(close_date, '') AS DATE) AS close_date,
               CAST(NULLIF(interest_rate, '') AS DECIMAL(18,2)) AS interest_rate
        FROM raw_accounts)"""

_WHOLE = r"[+-]?[0-9]+(\.0+)?"
_DEC = r"[+-]?[0-9]+(\.[0-9]+)?"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_FEED = rf"""
parsed AS (
  SELECT TransactionID AS transaction_id, AccountID AS account_id,
         CASE WHEN regexp_full_match(TransactionAmount, '{_DEC}') THEN TRY_CAST(TransactionAmount AS DECIMAL(18,2)) END AS transaction_amount,
         CASE WHEN regexp_full_match(TransactionDate, '{_TS}') THEN TRY_CAST(TransactionDate AS TIMESTAMP) END AS transaction_date,
         TransactionType AS transaction_type, Location AS location, DeviceID AS device_id, IPAddress AS ip_address,
         MerchantID AS merchant_id, Channel AS channel,
         CASE WHEN regexp_full_match(CustomerAge, '{_WHOLE}') THEN TRY_CAST(TRY_CAST(CustomerAge AS DECIMAL(38,0)) AS SMALLINT) END AS customer_age,
         CustomerOccupation AS customer_occupation,
         CASE WHEN regexp_full_match(TransactionDuration, '{_WHOLE}') THEN TRY_CAST(TRY_CAST(TransactionDuration AS DECIMAL(38,0)) AS INTEGER) END AS transaction_duration,
         CASE WHEN regexp_full_match(LoginAttempts, '{_WHOLE}') THEN TRY_CAST(TRY_CAST(LoginAttempts AS DECIMAL(38,0)) AS SMALLINT) END AS login_attempts,
         CASE WHEN regexp_full_match(AccountBalance, '{_DEC}') THEN TRY_CAST(AccountBalance AS DECIMAL(18,2)) END AS account_balance,
         CASE WHEN regexp_full_match(PreviousTransactionDate, '{_TS}') THEN TRY_CAST(PreviousTransactionDate AS TIMESTAMP) END AS previous_transaction_date,
         source_file, source_line
  FROM raw_feed),
feed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_line) AS rn
    FROM parsed WHERE transaction_id IS NOT NULL)
  WHERE rn = 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes)


DAILY_TRANSACTIONS_SQL = _with(_TXN, _CAL) + """
SELECT cal.year, cal.month, cal.week_of_year, cal.full_date, count(*) AS total_volume,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_value
FROM ok JOIN cal USING (date_id)
GROUP BY ALL ORDER BY full_date"""

TOP_CUSTOMERS_SQL = _with(_TXN, _CUST) + """
SELECT customer_id, full_name, segment, count(*) AS transaction_frequency,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_transaction_value
FROM ok JOIN cust USING (customer_id)
GROUP BY customer_id, full_name, segment
ORDER BY total_transaction_value DESC NULLS FIRST, transaction_frequency DESC, customer_id LIMIT 10"""

SEGMENT_DISTRIBUTION_SQL = _with(_TXN, _CUST) + """
SELECT c.segment, count(DISTINCT c.customer_id) AS total_customers, count(o.transaction_id) AS total_transactions,
       CAST(sum(o.amount) AS DECIMAL(28,2)) AS total_transaction_value
FROM cust c LEFT JOIN ok o ON o.customer_id = c.customer_id
GROUP BY c.segment"""

BRANCH_PERFORMANCE_SQL = _with(_TXN) + """
SELECT b.region, b.branch_name, count(*) AS total_transactions, CAST(sum(o.amount) AS DECIMAL(28,2)) AS total_transaction_value
FROM ok o JOIN raw_branches b ON o.branch_id = b.branch_id
GROUP BY b.region, b.branch_name"""

CHANNEL_USAGE_SQL = _with(_TXN, _CHAN) + """
SELECT channel_category, channel_name, is_digital, count(*) AS total_volume, CAST(sum(amount) AS DECIMAL(28,2)) AS total_value
FROM ok JOIN chan USING (channel_id) GROUP BY ALL"""

DIGITAL_TREND_SQL = _with(_TXN, _CAL, _CHAN) + """
SELECT cal.year, cal.month, chan.is_digital, count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_value
FROM ok JOIN chan USING (channel_id) JOIN cal USING (date_id) GROUP BY ALL"""

PRODUCT_PERFORMANCE_SQL = _with(_TXN, _ACC) + """
SELECT a.account_type, a.product_name, count(*) AS total_transactions,
       CAST(sum(o.amount) AS DECIMAL(28,2)) AS total_transaction_value,
       CAST(round(CAST(sum(o.balance_after) AS DECIMAL(38,6)) / count(o.balance_after), 6) AS DECIMAL(22,6)) AS avg_balance
FROM ok o JOIN acc a USING (account_id) GROUP BY ALL"""

FRAUD_WATCHLIST_SQL = _with(_FACT, _CUST, _CHAN) + """
SELECT f.transaction_id, f.transaction_code, c.full_name, ch.channel_name, f.amount, f.status, f.is_fraud,
       f.fraud_type, f.fraud_score, f.flagged_at
FROM fact f JOIN cust c USING (customer_id) JOIN chan ch USING (channel_id)
WHERE f.is_fraud OR (f.status = 'FAILED' AND f.amount > 50000000)"""

PERIOD_TRANSACTIONS_SQL = _with(_TXN, _CAL) + """,
d AS (SELECT full_date, amount FROM ok JOIN cal USING (date_id))
SELECT 'day' AS grain, full_date AS period_start, count(*) AS total_volume, CAST(sum(amount) AS DECIMAL(28,2)) AS total_value FROM d GROUP BY 1, 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', full_date) AS DATE), count(*), CAST(sum(amount) AS DECIMAL(28,2)) FROM d GROUP BY 1, 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', full_date) AS DATE), count(*), CAST(sum(amount) AS DECIMAL(28,2)) FROM d GROUP BY 1, 2"""

CUSTOMER_360_PROFILE_SQL = _with(_FACT, _CUST) + """
SELECT c.customer_id, c.full_name, c.segment,
       (SELECT count(*) FROM raw_accounts a WHERE a.customer_id = c.customer_id) AS accounts,
       (SELECT count(*) FROM raw_accounts a WHERE a.customer_id = c.customer_id AND a.status = 'ACTIVE') AS active_accounts,
       (SELECT count(*) FROM fact f WHERE f.customer_id = c.customer_id AND f.status = 'SUCCESS') AS success_transactions,
       (SELECT CAST(sum(amount) AS DECIMAL(28,2)) FROM fact f WHERE f.customer_id = c.customer_id AND f.status = 'SUCCESS') AS success_value,
       (SELECT min(transaction_date) FROM fact f WHERE f.customer_id = c.customer_id AND f.status = 'SUCCESS') AS first_success_date,
       (SELECT max(transaction_date) FROM fact f WHERE f.customer_id = c.customer_id AND f.status = 'SUCCESS') AS last_success_date,
       (SELECT count(*) FROM fact f WHERE f.customer_id = c.customer_id AND f.is_fraud) AS fraud_transactions
FROM cust c"""

BRANCH_SCORECARD_SQL = _with(_FACT, _CUST) + """
SELECT b.branch_id, b.branch_name, b.region,
       (SELECT count(*) FROM cust c WHERE c.branch_id = b.branch_id) AS home_customers,
       (SELECT count(*) FROM raw_accounts a WHERE a.branch_id = b.branch_id) AS accounts,
       (SELECT count(*) FROM fact f WHERE f.branch_id = b.branch_id AND f.status = 'SUCCESS') AS success_transactions,
       (SELECT CAST(sum(amount) AS DECIMAL(28,2)) FROM fact f WHERE f.branch_id = b.branch_id AND f.status = 'SUCCESS') AS success_value,
       (SELECT count(*) FROM fact f WHERE f.branch_id = b.branch_id AND f.is_fraud) AS fraud_transactions
FROM raw_branches b"""

MONTHLY_BRANCH_ROLLUP_SQL = _with(_TXN, _CAL) + """,
d AS (SELECT b.region, b.branch_name, CAST(date_trunc('month', cal.full_date) AS DATE) AS month_start, o.amount
      FROM ok o JOIN raw_branches b ON o.branch_id = b.branch_id JOIN cal USING (date_id))
SELECT CAST(CASE grouping(region, branch_name, month_start) WHEN 0 THEN 0 WHEN 2 THEN 1 WHEN 6 THEN 2 ELSE 3 END AS INTEGER) AS level,
       region, branch_name, month_start, count(*) AS total_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_value
FROM d GROUP BY GROUPING SETS ((region, branch_name, month_start), (region, month_start), (month_start), ())"""

MONTH_OVER_MONTH_GROWTH_SQL = _with(_TXN, _CAL) + """,
m AS (SELECT year, month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_value, year * 12 + month - 1 AS k
      FROM ok JOIN cal USING (date_id) GROUP BY year, month)
SELECT m.year, m.month, m.total_value, p.total_value AS previous_value,
       CASE WHEN p.total_value <> 0 THEN (CAST(m.total_value AS DOUBLE) - CAST(p.total_value AS DOUBLE))
            / CAST(p.total_value AS DOUBLE) * 100 END AS change_pct
FROM m LEFT JOIN m p ON p.k = m.k - 1"""

CUMULATIVE_DAILY_VALUE_SQL = _with(_TXN, _CAL) + """,
d AS (SELECT full_date, year, CAST(sum(amount) AS DECIMAL(28,2)) AS day_value FROM ok JOIN cal USING (date_id) GROUP BY ALL)
SELECT full_date, day_value,
       CAST(sum(day_value) OVER (PARTITION BY year ORDER BY full_date) AS DECIMAL(38,2)) AS year_to_date_value
FROM d"""

NET_FLOW_BY_MONTH_SQL = _with(_TXN, _CAL, _ACC) + """,
d AS (SELECT cal.year, cal.month, a.currency,
             CAST(coalesce(sum(o.amount) FILTER (WHERE o.transaction_type IN ('KREDIT','TRANSFER_IN','SETOR_TUNAI')), 0) AS DECIMAL(28,2)) AS inflow,
             CAST(coalesce(sum(o.amount) FILTER (WHERE o.transaction_type NOT IN ('KREDIT','TRANSFER_IN','SETOR_TUNAI')), 0) AS DECIMAL(28,2)) AS outflow
      FROM ok o JOIN cal USING (date_id) JOIN acc a USING (account_id) GROUP BY ALL)
SELECT year, month, currency, inflow, outflow, CAST(inflow - outflow AS DECIMAL(29,2)) AS net_flow FROM d"""

HOURLY_WEEKDAY_PROFILE_SQL = _with(_TXN) + """
SELECT CAST(isodow(transaction_at) AS INTEGER) AS day_of_week, CAST(hour(transaction_at) AS INTEGER) AS hour_of_day,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_value
FROM ok GROUP BY ALL"""

HOLIDAY_WEEKEND_EFFECT_SQL = _with(_TXN, _CAL) + """,
per_day AS (SELECT date_id, count(*) AS n, sum(amount) AS v FROM ok GROUP BY date_id)
SELECT is_weekend, is_holiday, count(*) AS days, CAST(coalesce(sum(n), 0) AS BIGINT) AS transactions,
       CAST(sum(v) AS DECIMAL(28,2)) AS total_value, coalesce(sum(n), 0) / count(*) AS avg_transactions_per_day
FROM cal LEFT JOIN per_day USING (date_id) GROUP BY ALL"""

TOP_CUSTOMERS_PER_BRANCH_SQL = _with(_TXN) + """,
p AS (SELECT branch_id, customer_id, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_value
      FROM ok GROUP BY ALL)
SELECT branch_id, CAST(rank AS INTEGER) AS rank, customer_id, transactions, total_value FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY total_value DESC, transactions DESC, customer_id) AS rank FROM p)
WHERE rank <= 3"""

DIGITAL_ADOPTION_BY_SEGMENT_SQL = _with(_TXN, _CUST, _CHAN) + """
SELECT c.segment, CAST(year(o.transaction_date) AS INTEGER) AS year, count(*) AS transactions,
       count(*) FILTER (WHERE ch.is_digital) AS digital_transactions,
       count(*) FILTER (WHERE ch.is_digital) / count(*) AS digital_share
FROM ok o JOIN cust c USING (customer_id) JOIN chan ch USING (channel_id) GROUP BY ALL"""

VALUE_BY_CURRENCY_SQL = _with(_TXN, _ACC) + """
SELECT a.currency, a.account_type, count(*) AS transactions, CAST(sum(o.amount) AS DECIMAL(28,2)) AS total_value,
       count(DISTINCT o.account_id) AS accounts
FROM ok o JOIN acc a USING (account_id) GROUP BY ALL"""

CALENDAR_GAPS_SQL = _with(_TXN, _CAL) + """
SELECT full_date, day_name, is_weekend, is_holiday FROM cal WHERE date_id NOT IN (SELECT date_id FROM ok)"""

FRAUD_TYPE_SUMMARY_SQL = _with(_FACT) + """
SELECT fraud_type, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(round(CAST(sum(fraud_score) AS DECIMAL(38,8)) / count(fraud_score), 8) AS DECIMAL(22,8)) AS avg_score,
       max(fraud_score) AS max_score
FROM fact WHERE is_fraud GROUP BY fraud_type"""

FRAUD_RATE_BY_CHANNEL_MONTH_SQL = _with(_FACT, _CAL, _CHAN) + """
SELECT ch.channel_name, cal.year, cal.month, count(*) AS transactions, count(*) FILTER (WHERE f.is_fraud) AS fraud_transactions,
       count(*) FILTER (WHERE f.is_fraud) / count(*) AS fraud_rate
FROM fact f JOIN chan ch USING (channel_id) JOIN cal USING (date_id) WHERE f.status = 'SUCCESS' GROUP BY ALL"""

FRAUD_TRAINING_FEATURES_SQL = _with(_FACT) + """,
known AS (
  SELECT f.transaction_id, count(*) AS known_frauds
  FROM fact f JOIN fact e ON e.account_id = f.account_id AND e.is_fraud
       AND e.transaction_at < f.transaction_at AND e.flagged_at < f.transaction_at GROUP BY ALL)
SELECT transaction_id, is_fraud, count(*) OVER last_day AS transactions_24h,
       count(*) FILTER (WHERE status = 'FAILED') OVER last_day AS failed_24h,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'SUCCESS') OVER last_month, 0) AS DECIMAL(28,2)) AS success_value_30d,
       date_diff('second', max(transaction_at) OVER (PARTITION BY account_id ORDER BY transaction_at
         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING), transaction_at) AS seconds_since_last,
       transaction_at = min(transaction_at) OVER (PARTITION BY account_id, channel_id) AS new_channel,
       coalesce(known_frauds, 0) AS known_frauds
FROM fact LEFT JOIN known USING (transaction_id)
WINDOW last_day AS (PARTITION BY account_id ORDER BY transaction_at RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING),
       last_month AS (PARTITION BY account_id ORDER BY transaction_at RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING)"""

VELOCITY_BURSTS_SQL = _with(_TXN) + """
SELECT account_id, time_bucket(INTERVAL 10 MINUTE, transaction_at) AS window_start, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_value
FROM ok GROUP BY ALL HAVING count(*) >= 5"""

PENDING_TRANSACTION_AGING_SQL = _with(_TXN) + """
SELECT transaction_id, account_id, transaction_date, CAST(DATE '2026-01-01' - transaction_date AS INTEGER) AS age_days,
       CASE WHEN DATE '2026-01-01' - transaction_date <= 7 THEN '0-7' WHEN DATE '2026-01-01' - transaction_date <= 30 THEN '8-30'
            WHEN DATE '2026-01-01' - transaction_date <= 90 THEN '31-90' ELSE '>90' END AS age_band
FROM txn WHERE status = 'PENDING'"""

DORMANT_ACCOUNT_DETECTION_SQL = _with(_TXN) + """,
last AS (SELECT account_id, max(transaction_date) AS last_success_date FROM ok GROUP BY account_id)
SELECT a.account_id, a.customer_id, l.last_success_date, CAST(DATE '2026-01-01' - l.last_success_date AS INTEGER) AS days_idle
FROM raw_accounts a LEFT JOIN last l USING (account_id)
WHERE a.status = 'ACTIVE' AND (l.last_success_date IS NULL OR DATE '2026-01-01' - l.last_success_date > 180)"""

FAILED_RATE_BY_CHANNEL_DAY_SQL = _with(_TXN) + """
SELECT transaction_date, channel_id, count(*) AS transactions, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'PENDING') AS pending, count(*) FILTER (WHERE status = 'FAILED') / count(*) AS failed_rate
FROM txn GROUP BY ALL"""

INACTIVE_ACCOUNT_ACTIVITY_SQL = _with(_TXN, _ACC) + """
SELECT a.account_id, a.status, a.close_date, count(*) AS transactions,
       count(*) FILTER (WHERE t.transaction_date > a.close_date) AS transactions_after_close
FROM acc a JOIN txn t USING (account_id) WHERE a.status <> 'ACTIVE' GROUP BY ALL"""

MEDIAN_BALANCE_BY_PRODUCT_SQL = _with(_TXN, _ACC) + """,
r AS (SELECT a.account_type, a.product_name, o.balance_after,
             row_number() OVER (PARTITION BY a.account_type, a.product_name ORDER BY o.balance_after) AS k,
             count(*) OVER (PARTITION BY a.account_type, a.product_name) AS n
      FROM ok o JOIN acc a USING (account_id))
SELECT account_type, product_name, max(n) AS transactions,
       CAST(CAST(sum(balance_after) FILTER (WHERE k IN ((n + 1) // 2, n // 2 + 1)) AS DECIMAL(38,3))
            / count(*) FILTER (WHERE k IN ((n + 1) // 2, n // 2 + 1)) AS DECIMAL(19,3)) AS median_balance
FROM r GROUP BY ALL"""

INTEREST_RATE_BY_PRODUCT_SQL = _with(_ACC) + """
SELECT account_type, product_name, currency, count(*) AS accounts, count(interest_rate) AS rated_accounts,
       min(interest_rate) AS min_rate, max(interest_rate) AS max_rate,
       CAST(round(CAST(sum(interest_rate) AS DECIMAL(38,6)) / count(interest_rate), 6) AS DECIMAL(22,6)) AS avg_rate
FROM acc GROUP BY ALL"""

ACCOUNT_OPENING_TREND_SQL = _with(_ACC) + """,
e AS (SELECT account_type, open_date AS d, 1 AS o, 0 AS c FROM acc WHERE open_date IS NOT NULL
      UNION ALL SELECT account_type, close_date, 0, 1 FROM acc WHERE close_date IS NOT NULL)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, account_type,
       CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed
FROM e GROUP BY ALL"""

CUSTOMERS_WITHOUT_ACCOUNTS_SQL = _with(_CUST) + """
SELECT customer_id, full_name, segment, registration_date FROM cust
WHERE customer_id NOT IN (SELECT customer_id FROM raw_accounts WHERE customer_id IS NOT NULL)"""

CUSTOMER_PROFILE_CUBE_SQL = _with(_CUST) + """
SELECT CAST(grouping(segment, salary_segment, credit_score_segment) AS INTEGER) AS grouping_id,
       segment, salary_segment, credit_score_segment, count(*) AS customers,
       count(*) FILTER (WHERE is_active) AS active_customers, avg(credit_score) AS avg_credit_score
FROM cust GROUP BY CUBE (segment, salary_segment, credit_score_segment)"""

PRODUCT_MIX_BY_SEGMENT_SQL = _with(_CUST) + """
SELECT c.segment, a.account_type, a.product_name, count(*) AS accounts, count(DISTINCT a.customer_id) AS customers,
       count(*) FILTER (WHERE a.status = 'ACTIVE') AS active_accounts
FROM raw_accounts a JOIN cust c USING (customer_id) GROUP BY ALL"""

CHURN_RATE_BY_SEGMENT_SQL = r"""
WITH churn AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber) AS rn
                 FROM raw_churn WHERE CustomerId IS NOT NULL) WHERE rn = 1),
c AS (
  SELECT Geography AS geography,
         CASE WHEN Age < 30 THEN 'Young' WHEN Age BETWEEN 30 AND 45 THEN 'Middle' WHEN Age BETWEEN 46 AND 60 THEN 'Senior' ELSE 'Elder' END AS age_group,
         CASE WHEN Balance = 0 THEN 'Zero' WHEN Balance < 50000 THEN 'Low' WHEN Balance < 100000 THEN 'Medium' WHEN Balance < 150000 THEN 'High' ELSE 'Very High' END AS balance_segment,
         CASE WHEN CreditScore < 580 THEN 'Poor' WHEN CreditScore < 670 THEN 'Fair' WHEN CreditScore < 740 THEN 'Good' WHEN CreditScore < 800 THEN 'Very Good' ELSE 'Exceptional' END AS credit_score_segment,
         CAST(NumOfProducts AS VARCHAR) AS num_of_products,
         Exited <> 0 AS exited
  FROM churn),
long AS (
  SELECT 'geography' AS dimension, geography AS value, exited FROM c
  UNION ALL SELECT 'age_group', age_group, exited FROM c
  UNION ALL SELECT 'balance_segment', balance_segment, exited FROM c
  UNION ALL SELECT 'credit_score_segment', credit_score_segment, exited FROM c
  UNION ALL SELECT 'num_of_products', num_of_products, exited FROM c)
SELECT dimension, value, count(*) AS customers, count(*) FILTER (WHERE exited) AS exited_customers,
       CASE WHEN count(exited) > 0 THEN count(*) FILTER (WHERE exited) / count(exited) END AS churn_rate
FROM long GROUP BY ALL"""

FEED_CHANNEL_SUMMARY_SQL = _with(_FEED) + """
SELECT channel, transaction_type, count(*) AS transactions, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(round(CAST(sum(transaction_amount) AS DECIMAL(38,6)) / count(transaction_amount), 6) AS DECIMAL(22,6)) AS avg_amount,
       avg(CAST(transaction_duration AS DOUBLE)) AS avg_duration
FROM feed GROUP BY ALL"""

FEED_MERCHANT_TOP_SQL = _with(_FEED) + """,
m AS (SELECT merchant_id, count(*) AS transactions, CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS total_amount
      FROM feed WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT merchant_id, CAST(row_number() OVER (ORDER BY total_amount DESC, merchant_id) AS INTEGER) AS rank, transactions, total_amount
FROM m ORDER BY total_amount DESC, merchant_id LIMIT 20"""

FEED_OCCUPATION_AGE_PROFILE_SQL = _with(_FEED) + """
SELECT customer_occupation,
       CASE WHEN customer_age < 30 THEN 'Young' WHEN customer_age BETWEEN 30 AND 45 THEN 'Middle'
            WHEN customer_age BETWEEN 46 AND 60 THEN 'Senior' ELSE 'Elder' END AS age_group,
       count(*) AS transactions,
       CAST(round(CAST(sum(transaction_amount) AS DECIMAL(38,6)) / count(transaction_amount), 6) AS DECIMAL(22,6)) AS avg_amount,
       avg(CAST(login_attempts AS DOUBLE)) AS avg_login_attempts
FROM feed GROUP BY ALL"""

FEED_SUSPICIOUS_LOGINS_SQL = _with(_FEED) + """
SELECT transaction_id, account_id, login_attempts, transaction_amount, transaction_date, device_id
FROM feed WHERE login_attempts > 3"""

FEED_SHARED_DEVICES_SQL = _with(_FEED) + """
SELECT device_id, count(DISTINCT account_id) AS accounts, count(*) AS transactions
FROM feed WHERE account_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT account_id) >= 2"""

FEED_PARSE_QUALITY_SQL = _with(_FEED.split("feed AS")[0].rstrip().rstrip(",")) + """,
p AS (SELECT r.TransactionAmount, r.AccountBalance, r.TransactionDate, r.PreviousTransactionDate, r.CustomerAge,
             r.LoginAttempts, r.TransactionDuration, x.* FROM raw_feed r JOIN parsed x USING (source_line)),
long AS (
  SELECT 'TransactionAmount' AS column_name, TransactionAmount AS raw, transaction_amount IS NULL AS bad FROM p
  UNION ALL SELECT 'AccountBalance', AccountBalance, account_balance IS NULL FROM p
  UNION ALL SELECT 'TransactionDate', TransactionDate, transaction_date IS NULL FROM p
  UNION ALL SELECT 'PreviousTransactionDate', PreviousTransactionDate, previous_transaction_date IS NULL FROM p
  UNION ALL SELECT 'CustomerAge', CustomerAge, customer_age IS NULL FROM p
  UNION ALL SELECT 'LoginAttempts', LoginAttempts, login_attempts IS NULL FROM p
  UNION ALL SELECT 'TransactionDuration', TransactionDuration, transaction_duration IS NULL FROM p)
SELECT column_name, count(*) FILTER (WHERE raw IS NOT NULL AND raw <> '') AS present,
       count(*) FILTER (WHERE raw IS NOT NULL AND raw <> '' AND bad) AS unreadable
FROM long GROUP BY column_name"""

FEED_REJECTED_ROWS_SQL = r"""
SELECT source_line, source_file, TransactionID AS transaction_id, 'null_key' AS reason FROM raw_feed WHERE TransactionID IS NULL
UNION ALL
SELECT source_line, source_file, TransactionID, 'duplicate' FROM (
  SELECT *, min(source_line) OVER (PARTITION BY TransactionID) AS first_line FROM raw_feed WHERE TransactionID IS NOT NULL)
WHERE source_line > first_line"""

FEED_LOAD_METRICS_SQL = r"""
SELECT count(*) AS rows_read,
       count(*) - count(DISTINCT TransactionID) - max(CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) AS duplicates_removed,
       max(CASE WHEN TransactionID IS NULL THEN 1 ELSE 0 END) AS null_keys_removed,
       count(DISTINCT TransactionID) AS rows_loaded
FROM raw_feed"""

ACCOUNT_OWNER_MISMATCH_SQL = r"""
SELECT t.transaction_id, t.account_id, t.customer_id AS txn_customer_id, a.customer_id AS account_customer_id,
       t.branch_id AS txn_branch_id, a.branch_id AS account_branch_id
FROM raw_transactions t JOIN raw_accounts a USING (account_id)
WHERE t.customer_id IS DISTINCT FROM a.customer_id OR t.branch_id IS DISTINCT FROM a.branch_id"""

BALANCE_RULE_VIOLATIONS_SQL = _with(_TXN) + """,
e AS (SELECT transaction_id, transaction_type, balance_before, amount, balance_after,
             CAST(CASE WHEN transaction_type IN ('DEBIT','TRANSFER_OUT','TARIK_TUNAI','PEMBAYARAN') THEN balance_before - amount
                       ELSE balance_before + amount END AS DECIMAL(19,2)) AS expected_balance_after FROM txn)
SELECT * FROM e WHERE balance_after IS DISTINCT FROM expected_balance_after"""

BUSINESS_CODE_MISMATCH_SQL = r"""
WITH e AS (
  SELECT transaction_id, transaction_code, reference_no,
         'TRX' || CASE WHEN length(CAST(transaction_id AS VARCHAR)) >= 10 THEN CAST(transaction_id AS VARCHAR)
                       ELSE lpad(CAST(transaction_id AS VARCHAR), 10, '0') END AS expected_code,
         'REF' || strftime(CAST(transaction_date AS DATE), '%Y%m%d')
               || CASE WHEN length(CAST(transaction_id AS VARCHAR)) >= 8 THEN CAST(transaction_id AS VARCHAR)
                       ELSE lpad(CAST(transaction_id AS VARCHAR), 8, '0') END AS expected_reference
  FROM raw_transactions)
SELECT * FROM e WHERE transaction_code IS DISTINCT FROM expected_code
                   OR (reference_no IS NOT NULL AND reference_no IS DISTINCT FROM expected_reference)"""

BOOKING_DATE_MISMATCH_SQL = _with(_TXN) + """
SELECT transaction_id, transaction_date, transaction_at,
       CAST(transaction_date - CAST(transaction_at AS DATE) AS INTEGER) AS day_difference
FROM txn WHERE CAST(transaction_at AS DATE) <> transaction_date"""

EMAIL_NAME_MISMATCH_SQL = _with(_CUST) + """,
e AS (SELECT customer_id, full_name, email, substring(replace(replace(lower(full_name), ' ', ''), '.', ''), 1, 10) AS expected_prefix
      FROM cust WHERE email IS NOT NULL)
SELECT * FROM e WHERE NOT starts_with(email, expected_prefix)"""

ORPHAN_FRAUD_LABELS_SQL = r"""
SELECT transaction_id, transaction_code, is_fraud, fraud_type FROM raw_fraud_labels
WHERE transaction_id NOT IN (SELECT transaction_id FROM raw_transactions)"""

ORPHAN_FACT_KEYS_SQL = _with(_TXN, _CAL, _CUST) + """
SELECT 'customer' AS dimension, count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_keys
FROM txn WHERE customer_id NOT IN (SELECT customer_id FROM cust)
UNION ALL SELECT 'account', count(*), count(DISTINCT account_id) FROM txn WHERE account_id NOT IN (SELECT account_id FROM raw_accounts)
UNION ALL SELECT 'branch', count(*), count(DISTINCT branch_id) FROM txn WHERE branch_id NOT IN (SELECT branch_id FROM raw_branches)
UNION ALL SELECT 'channel', count(*), count(DISTINCT channel_id) FROM txn WHERE channel_id NOT IN (SELECT channel_id FROM raw_channels)
UNION ALL SELECT 'date', count(*), count(DISTINCT date_id) FROM txn WHERE date_id NOT IN (SELECT date_id FROM cal)"""

FRAUD_LABEL_SAMPLE_SQL = r"""
SELECT transaction_id, transaction_code, CAST(transaction_at AS TIMESTAMP) AS flagged_at
FROM raw_transactions
WHERE status = 'SUCCESS'
  AND CAST('0x' || substr(md5('42:' || CAST(transaction_id AS VARCHAR)), 1, 8) AS BIGINT) < 0.012 * 4294967296"""

PRIMARY_KEY_VIOLATIONS_SQL = _with(_FACT) + """,
keys AS (
  SELECT 'raw_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value FROM raw_customers
  UNION ALL SELECT 'raw_accounts', CAST(account_id AS VARCHAR) FROM raw_accounts
  UNION ALL SELECT 'raw_transactions', CAST(transaction_id AS VARCHAR) FROM raw_transactions
  UNION ALL SELECT 'raw_fraud_labels', CAST(transaction_id AS VARCHAR) FROM raw_fraud_labels
  UNION ALL SELECT 'raw_churn', CAST(CustomerId AS VARCHAR) FROM raw_churn
  UNION ALL SELECT 'raw_feed', TransactionID FROM raw_feed
  UNION ALL SELECT 'fact_transaction', CAST(transaction_id AS VARCHAR) FROM fact)
SELECT table_name, key_value, count(*) AS occurrences FROM keys
GROUP BY table_name, key_value HAVING count(*) > 1 OR key_value IS NULL"""


def _limit_sql(limits: dict[str, dict[str, int]]) -> str:
    parts = []
    for table, cols in limits.items():
        for col, n in cols.items():
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                         f"CAST(max(length(\"{col}\")) AS INTEGER) AS max_length, {n} AS char_limit, "
                         f"count(*) FILTER (WHERE length(\"{col}\") > {n}) AS over_limit FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_LIMIT_VIOLATIONS_SQL = _limit_sql(RAW_COLUMN_LIMITS)

LATEST_ACCOUNT_BALANCE_SQL = _with(_TXN, _ACC) + """
SELECT o.account_id, a.currency, arg_max(o.transaction_id, (o.transaction_at, o.transaction_id)) AS last_transaction_id,
       max(o.transaction_at) AS last_transaction_at,
       arg_max(o.balance_after, (o.transaction_at, o.transaction_id)) AS balance_after
FROM ok o JOIN acc a USING (account_id) GROUP BY o.account_id, a.currency"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _with(_TXN, _CAL) + """
SELECT cal.year, cal.month, count(DISTINCT customer_id) AS active_customers, count(*) AS transactions
FROM ok JOIN cal USING (date_id) GROUP BY cal.year, cal.month"""

MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""
WITH {_TXN},
r AS (
  SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
         transaction_type IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI', 'PEMBAYARAN') AS is_out FROM ok),
n AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, month_start ORDER BY transaction_at, transaction_id) AS up,
         row_number() OVER (PARTITION BY account_id, month_start ORDER BY transaction_at DESC, transaction_id DESC) AS down FROM r)
SELECT account_id, month_start, any_value(account_no) AS account_no, any_value(currency) AS currency, count(*) AS transactions,
       coalesce(sum(amount) FILTER (NOT is_out), 0) AS money_in, coalesce(sum(amount) FILTER (is_out), 0) AS money_out,
       max(balance_before) FILTER (up = 1) AS opening_balance, max(balance_after) FILTER (down = 1) AS closing_balance
FROM n JOIN raw_accounts USING (account_id) GROUP BY account_id, month_start"""

FACT_TRANSACTION_SQL = _with(_FACT) + """
SELECT transaction_id, transaction_code, account_id, customer_id, branch_id, channel_id, date_id, transaction_at, transaction_type,
       amount, balance_before, balance_after, status, reference_no, is_fraud, fraud_type, fraud_score, flagged_at
FROM fact"""

DIM_ACCOUNTS_SQL = _with(_ACC) + """
SELECT account_id, account_no, acc.account_type, acc.product_name, acc.currency, acc.open_date, acc.close_date, acc.status,
       acc.interest_rate, acc.customer_id, acc.branch_id
FROM acc JOIN raw_accounts USING (account_id)"""

CHURN_CLEAN_SQL = r"""
SELECT CustomerId AS customer_id, Surname AS surname, CreditScore AS credit_score, Geography AS geography, Gender AS gender, Age AS age,
       Tenure AS tenure, CAST(Balance AS DECIMAL(18,2)) AS balance, NumOfProducts AS num_of_products, HasCrCard <> 0 AS has_cr_card,
       IsActiveMember <> 0 AS is_active_member, CAST(EstimatedSalary AS DECIMAL(18,2)) AS estimated_salary, Exited <> 0 AS exited,
       CASE WHEN Age < 30 THEN 'Young' WHEN Age BETWEEN 30 AND 45 THEN 'Middle' WHEN Age BETWEEN 46 AND 60 THEN 'Senior' ELSE 'Elder' END AS age_group,
       CASE WHEN Balance = 0 THEN 'Zero' WHEN Balance < 50000 THEN 'Low' WHEN Balance < 100000 THEN 'Medium'
            WHEN Balance < 150000 THEN 'High' ELSE 'Very High' END AS balance_segment,
       CASE WHEN CreditScore < 580 THEN 'Poor' WHEN CreditScore < 670 THEN 'Fair' WHEN CreditScore < 740 THEN 'Good'
            WHEN CreditScore < 800 THEN 'Very Good' ELSE 'Exceptional' END AS credit_score_segment
FROM raw_churn WHERE CustomerId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY RowNumber) = 1"""

AMOUNT_OUTLIERS_SQL = _with(_TXN) + """,
stats AS (
  SELECT account_id, avg(CAST(amount AS DOUBLE)) AS account_mean, stddev_pop(CAST(amount AS DOUBLE)) AS account_stddev
  FROM ok GROUP BY account_id HAVING count(*) >= 10)
SELECT transaction_id, account_id, amount, account_mean, account_stddev
FROM ok JOIN stats USING (account_id) WHERE CAST(amount AS DOUBLE) > account_mean + 3 * account_stddev"""

#: Stored tables without their load time, and results whose last digits depend on the order of additions.
APART_FROM_NOISE: dict[str, str] = {
    "fact_transaction": FACT_TRANSACTION_SQL,
    "dim_accounts": DIM_ACCOUNTS_SQL,
    "churn_load": CHURN_CLEAN_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
}

ORACLES: dict[str, str] = {
    "monthly_account_statements": MONTHLY_ACCOUNT_STATEMENTS_SQL,
    "daily_transactions": DAILY_TRANSACTIONS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "segment_distribution": SEGMENT_DISTRIBUTION_SQL,
    "branch_performance": BRANCH_PERFORMANCE_SQL,
    "channel_usage": CHANNEL_USAGE_SQL,
    "digital_trend": DIGITAL_TREND_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "fraud_watchlist": FRAUD_WATCHLIST_SQL,
    "period_transactions": PERIOD_TRANSACTIONS_SQL,
    "customer_360_profile": CUSTOMER_360_PROFILE_SQL,
    "branch_scorecard": BRANCH_SCORECARD_SQL,
    "monthly_branch_rollup": MONTHLY_BRANCH_ROLLUP_SQL,
    "month_over_month_growth": MONTH_OVER_MONTH_GROWTH_SQL,
    "cumulative_daily_value": CUMULATIVE_DAILY_VALUE_SQL,
    "net_flow_by_month": NET_FLOW_BY_MONTH_SQL,
    "hourly_weekday_profile": HOURLY_WEEKDAY_PROFILE_SQL,
    "holiday_weekend_effect": HOLIDAY_WEEKEND_EFFECT_SQL,
    "top_customers_per_branch": TOP_CUSTOMERS_PER_BRANCH_SQL,
    "digital_adoption_by_segment": DIGITAL_ADOPTION_BY_SEGMENT_SQL,
    "value_by_currency": VALUE_BY_CURRENCY_SQL,
    "calendar_gaps": CALENDAR_GAPS_SQL,
    "fraud_type_summary": FRAUD_TYPE_SUMMARY_SQL,
    "fraud_rate_by_channel_month": FRAUD_RATE_BY_CHANNEL_MONTH_SQL,
    "fraud_training_features": FRAUD_TRAINING_FEATURES_SQL,
    "velocity_bursts": VELOCITY_BURSTS_SQL,
    "pending_transaction_aging": PENDING_TRANSACTION_AGING_SQL,
    "dormant_account_detection": DORMANT_ACCOUNT_DETECTION_SQL,
    "failed_rate_by_channel_day": FAILED_RATE_BY_CHANNEL_DAY_SQL,
    "inactive_account_activity": INACTIVE_ACCOUNT_ACTIVITY_SQL,
    "median_balance_by_product": MEDIAN_BALANCE_BY_PRODUCT_SQL,
    "interest_rate_by_product": INTEREST_RATE_BY_PRODUCT_SQL,
    "account_opening_trend": ACCOUNT_OPENING_TREND_SQL,
    "customers_without_accounts": CUSTOMERS_WITHOUT_ACCOUNTS_SQL,
    "customer_profile_cube": CUSTOMER_PROFILE_CUBE_SQL,
    "product_mix_by_segment": PRODUCT_MIX_BY_SEGMENT_SQL,
    "churn_rate_by_segment": CHURN_RATE_BY_SEGMENT_SQL,
    "feed_channel_summary": FEED_CHANNEL_SUMMARY_SQL,
    "feed_merchant_top": FEED_MERCHANT_TOP_SQL,
    "feed_occupation_age_profile": FEED_OCCUPATION_AGE_PROFILE_SQL,
    "feed_suspicious_logins": FEED_SUSPICIOUS_LOGINS_SQL,
    "feed_shared_devices": FEED_SHARED_DEVICES_SQL,
    "feed_parse_quality": FEED_PARSE_QUALITY_SQL,
    "feed_rejected_rows": FEED_REJECTED_ROWS_SQL,
    "feed_load_metrics": FEED_LOAD_METRICS_SQL,
    "fraud_label_sample": FRAUD_LABEL_SAMPLE_SQL,
    "latest_account_balance": LATEST_ACCOUNT_BALANCE_SQL,
    "monthly_active_customers": MONTHLY_ACTIVE_CUSTOMERS_SQL,
}
