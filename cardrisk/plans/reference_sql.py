"""Reference SQL (DuckDB dialect) stating what the batch jobs compute.

Each constant is a complete query over views named after the stored tables
(``card_txn_raw``, ``txn_to_score``, ``txn_csv_lines``).  They are plain
single-machine statements - windows over whole tables, exact medians by
sorting - and serve as independent checks of the distributed jobs in
``cardrisk.plans.jobs`` on small data.  Conventions shared with the jobs:
amount means come from decimal(38,6) sums; times are UTC microseconds from
the 2013-01-01 base.
"""

from __future__ import annotations

_V = ", ".join(f"v{i}" for i in range(1, 29))
_EXPORT = f"time_seconds, {_V}, amount, class"
_FILL = ",\n    ".join(
    f"coalesce(d.v{i}, m.v{i}) AS v{i}" for i in range(1, 29)
)
_MEDIANS = ",\n    ".join(f"quantile_disc(v{i}, 0.5) AS v{i}" for i in range(1, 29))


def _text(x: str) -> str:
    # Shortest plain decimal text for values with at most six decimals.
    return f"regexp_replace(regexp_replace(CAST(CAST({x} AS DECIMAL(38,6)) AS VARCHAR), '0+$', ''), '\\.$', '')"


# Distinct export records: the lowest txn_id of every group of copies.
DEDUP_CTE = f"""
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_EXPORT} ORDER BY txn_id) AS rn
    FROM card_txn_raw
  ) WHERE rn = 1
)"""

MEDIANS_CTE = f"""
medians AS (
  SELECT
    {_MEDIANS},
    quantile_disc(amount, 0.5) AS amount
  FROM dedup
)"""

FILLED_CTE = f"""
filled AS (
  SELECT
    d.txn_id,
    d.time_seconds,
    {_FILL},
    coalesce(d.amount, m.amount) AS amount,
    CAST(coalesce(d.class, 0) AS INTEGER) AS class,
    d.card_ref,
    d.source_file,
    d.raw_loaded_at
  FROM dedup d CROSS JOIN medians m
)"""

FEATURES_CTE = """
timed AS (
  SELECT *,
    1356998400000000 + CAST(round(time_seconds * 1000000.0) AS BIGINT) AS ts_us
  FROM filled
),
features AS (
  SELECT *,
    make_timestamp(ts_us) AS transaction_ts,
    CAST(floor(ts_us / 3600000000) % 24 AS INTEGER) AS transaction_hour,
    coalesce(CAST(floor(ts_us / 3600000000) % 24 AS INTEGER) BETWEEN 0 AND 5, false) AS is_night_transaction,
    CASE WHEN amount > -1 THEN ln(amount + 1) END AS transaction_amount_log,
    CAST(DATE '1970-01-01' + CAST(floor(ts_us / 86400000000) AS INTEGER) AS DATE) AS transaction_date
  FROM timed
)"""

CARDS_CTE = f"""
hashed AS (
  SELECT *, md5({_text('time_seconds')} || '|' || {_text('amount')}) AS card_hash FROM features
),
carded AS (
  SELECT *,
    CAST((row_number() OVER (ORDER BY card_hash ASC NULLS LAST, txn_id) - 1) % 2000 AS INTEGER) AS card_bucket
  FROM hashed
),
carded2 AS (
  SELECT *, 'card_' || lpad(CAST(card_bucket AS VARCHAR), 4, '0') AS card_id FROM carded
)"""

CLEAN_CTE = """
clean AS (
  SELECT
    txn_id AS id, transaction_ts, card_id, card_bucket,
    v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14,
    v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28,
    amount, class, transaction_hour, is_night_transaction, transaction_amount_log,
    COUNT(*) OVER (PARTITION BY card_id ORDER BY ts_us
                   RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS transactions_per_user_last_24h,
    coalesce(
      CAST(SUM(CAST(amount AS DECIMAL(38,6))) OVER w7 AS DOUBLE) / NULLIF(COUNT(amount) OVER w7, 0),
      0.0) AS avg_amount_last_7days
  FROM carded2
  WINDOW w7 AS (PARTITION BY card_id ORDER BY ts_us
                RANGE BETWEEN 604800000000 PRECEDING AND 1000000 PRECEDING)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_CLEAN_CHAIN = (DEDUP_CTE, MEDIANS_CTE, FILLED_CTE, FEATURES_CTE, CARDS_CTE, CLEAN_CTE)

DEDUP_RAW_TRANSACTIONS = _with(DEDUP_CTE) + "\nSELECT * FROM dedup"

RAW_COLUMN_MEDIANS = _with(DEDUP_CTE, MEDIANS_CTE) + "\nSELECT * FROM medians"

IMPUTE_MISSING_VALUES = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE) + "\nSELECT * FROM filled"

ROW_FEATURES = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE, FEATURES_CTE) + """
SELECT txn_id, transaction_ts, transaction_hour, is_night_transaction,
       transaction_amount_log, transaction_date
FROM features"""

CARD_BUCKET_ASSIGNMENT = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE, FEATURES_CTE, CARDS_CTE) + """
SELECT txn_id, card_bucket, card_id FROM carded2"""

CARD_REF_ROLLING_FEATURES = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE, FEATURES_CTE) + """
SELECT txn_id, card_ref,
  CASE WHEN card_ref IS NOT NULL THEN
    COUNT(*) OVER (PARTITION BY card_ref ORDER BY ts_us
                   RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) END AS txn_count_24h,
  CASE WHEN card_ref IS NOT NULL THEN coalesce(
    CAST(SUM(CAST(amount AS DECIMAL(38,6))) OVER w7 AS DOUBLE) / NULLIF(COUNT(amount) OVER w7, 0),
    0.0) END AS avg_amount_prior_7d
FROM features
WINDOW w7 AS (PARTITION BY card_ref ORDER BY ts_us
              RANGE BETWEEN 604800000000 PRECEDING AND 1000000 PRECEDING)"""

ETL_TRANSACTIONS_CLEAN = _with(*_CLEAN_CHAIN) + "\nSELECT * FROM clean"

_SUMMARY = """
  COUNT(*) AS total_transactions,
  CAST(SUM(class) AS BIGINT) AS fraud_transactions,
  CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / COUNT(amount) AS avg_amount,
  MAX(amount) AS max_amount,
  MIN(amount) AS min_amount"""

CLASS_DISTRIBUTION = _with(*_CLEAN_CHAIN) + """
SELECT class, COUNT(*) AS row_count FROM clean GROUP BY class"""

GLOBAL_FRAUD_STATS = _with(*_CLEAN_CHAIN) + """
SELECT COUNT(*) AS total_transactions,
  CAST(count_if(coalesce(class = 1, false)) AS BIGINT) AS fraud_transactions,
  CAST(count_if(coalesce(class = 1, false)) AS DOUBLE) / NULLIF(COUNT(*), 0) AS fraud_rate,
  CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / COUNT(amount) AS avg_amount,
  MAX(amount) AS max_amount
FROM clean"""

UNIQUE_CARDS = _with(*_CLEAN_CHAIN) + """
SELECT COUNT(DISTINCT card_id) AS unique_users FROM clean"""

FRAUD_SUMMARY_BY_HOUR = _with(*_CLEAN_CHAIN) + f"""
SELECT CAST(transaction_ts AS DATE) AS date, transaction_hour, {_SUMMARY},
  CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate,
  CASE WHEN transaction_hour BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night
FROM clean WHERE transaction_ts IS NOT NULL
GROUP BY 1, 2"""

FRAUD_SUMMARY_BY_DAY = _with(*_CLEAN_CHAIN) + f"""
SELECT CAST(transaction_ts AS DATE) AS date, {_SUMMARY},
  CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate
FROM clean WHERE transaction_ts IS NOT NULL
GROUP BY 1"""

_BY_CARD = """
by_card AS (
  SELECT card_id, COUNT(*) AS total_transactions,
    CAST(SUM(class) AS BIGINT) AS fraud_transactions,
    CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / COUNT(amount) AS avg_amount,
    MAX(amount) AS max_amount,
    MAX(transaction_ts) AS last_tx_ts,
    CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate
  FROM clean GROUP BY card_id
),
overall AS (SELECT CAST(count_if(coalesce(class = 1, false)) AS DOUBLE) / COUNT(*) AS rate FROM clean),
summary AS (
  SELECT b.*, CASE WHEN b.fraud_rate > o.rate THEN 1 ELSE 0 END AS is_risky
  FROM by_card b CROSS JOIN overall o
)"""

FRAUD_SUMMARY_BY_CARD = _with(*_CLEAN_CHAIN, _BY_CARD) + "\nSELECT * FROM summary"

FRAUD_SUMMARY_BY_CARD_REF = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE, FEATURES_CTE) + """,
by_ref AS (
  SELECT card_ref, COUNT(*) AS total_transactions,
    CAST(SUM(class) AS BIGINT) AS fraud_transactions,
    CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / COUNT(amount) AS avg_amount,
    MAX(amount) AS max_amount,
    MAX(transaction_ts) AS last_tx_ts,
    CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate
  FROM features WHERE card_ref IS NOT NULL GROUP BY card_ref
),
overall AS (SELECT CAST(count_if(coalesce(class = 1, false)) AS DOUBLE) / COUNT(*) AS rate FROM features)
SELECT b.*, CASE WHEN b.fraud_rate > o.rate THEN 1 ELSE 0 END AS is_risky
FROM by_ref b CROSS JOIN overall o"""

PEAK_FRAUD_HOUR = _with(*_CLEAN_CHAIN) + """,
cells AS (
  SELECT CAST(transaction_ts AS DATE) AS date, transaction_hour,
    CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate
  FROM clean WHERE transaction_ts IS NOT NULL GROUP BY 1, 2
)
SELECT transaction_hour AS peak_fraud_hour, date AS peak_date, fraud_rate AS peak_fraud_rate
FROM cells ORDER BY fraud_rate DESC, date, transaction_hour LIMIT 1"""

PEAK_FRAUD_DATE = _with(*_CLEAN_CHAIN) + """,
days AS (
  SELECT CAST(transaction_ts AS DATE) AS date,
    CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate
  FROM clean WHERE transaction_ts IS NOT NULL GROUP BY 1
)
SELECT strftime(date, '%Y-%m-%d') AS peak_fraud_date, fraud_rate AS peak_fraud_rate
FROM days ORDER BY fraud_rate DESC, date LIMIT 1"""

HOUR_OF_DAY_PROFILE = _with(*_CLEAN_CHAIN) + """
SELECT transaction_hour,
  CAST(count_if(coalesce(class = 0, false)) AS BIGINT) AS legit_transactions,
  CAST(count_if(coalesce(class = 1, false)) AS BIGINT) AS fraud_transactions,
  COUNT(*) AS total_transactions,
  CAST(count_if(coalesce(class = 1, false)) AS DOUBLE) / COUNT(*) AS fraud_rate
FROM clean WHERE transaction_hour IS NOT NULL GROUP BY 1"""

TOP_RISKY_CARDS = _with(*_CLEAN_CHAIN, _BY_CARD) + """
SELECT card_id, total_transactions, fraud_transactions, fraud_rate,
  CAST(row_number() OVER (ORDER BY fraud_rate DESC, card_id) AS INTEGER) AS risk_rank
FROM summary WHERE fraud_rate > 0.015
ORDER BY fraud_rate DESC, card_id LIMIT 10"""

SAFE_HIGH_VOLUME_CARDS = _with(*_CLEAN_CHAIN, _BY_CARD) + """
SELECT card_id, total_transactions, avg_amount, max_amount, last_tx_ts
FROM summary WHERE total_transactions >= 140 AND fraud_transactions = 0"""

SPEND_RISK_CORRELATION = _with(*_CLEAN_CHAIN, _BY_CARD) + """
SELECT count_if(coalesce(avg_amount IS NOT NULL AND fraud_rate IS NOT NULL, false)) AS cards,
  CASE WHEN count_if(coalesce(avg_amount IS NOT NULL AND fraud_rate IS NOT NULL, false)) >= 2
        AND stddev_pop(avg_amount) > 0 AND stddev_pop(fraud_rate) > 0
       THEN corr(avg_amount, fraud_rate) END AS correlation_value
FROM summary"""

KPI_STATISTICS = _with(*_CLEAN_CHAIN) + """,
stats AS (
  SELECT COUNT(*) AS total_transactions,
    CAST(count_if(coalesce(class = 1, false)) AS BIGINT) AS fraud_transactions,
    round_even(CAST(count_if(coalesce(class = 1, false)) AS DOUBLE) / COUNT(*) * 100.0 * 1000.0, 0) / 1000.0 AS fraud_rate,
    round_even(CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / COUNT(amount) * 100.0, 0) / 100.0
      AS avg_transaction_amount,
    round_even(MAX(amount) * 100.0, 0) / 100.0 AS max_transaction_amount,
    COUNT(DISTINCT card_id) AS unique_users
  FROM clean
),
cells AS (
  SELECT CAST(transaction_ts AS DATE) AS date, transaction_hour,
    CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate
  FROM clean WHERE transaction_ts IS NOT NULL GROUP BY 1, 2
),
days AS (
  SELECT CAST(transaction_ts AS DATE) AS date, CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate
  FROM clean WHERE transaction_ts IS NOT NULL GROUP BY 1
)
SELECT s.*,
  (SELECT transaction_hour FROM cells ORDER BY fraud_rate DESC, date, transaction_hour LIMIT 1)
    AS peak_fraud_hour,
  (SELECT strftime(date, '%Y-%m-%d') FROM days ORDER BY fraud_rate DESC, date LIMIT 1)
    AS peak_fraud_date
FROM stats s"""

_PROFILE_COLS = (
    ["id"]
    + [f"v{i}" for i in range(1, 29)]
    + ["amount", "class", "transaction_hour", "transaction_amount_log",
       "transactions_per_user_last_24h", "avg_amount_last_7days"]
)

COLUMN_PROFILE = _with(*_CLEAN_CHAIN) + "\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column, count_if(coalesce({c} IS NULL, false)) AS null_count, COUNT({c}) AS non_null_count, "
        f"CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value FROM clean"
        for c in _PROFILE_COLS
    ]
    + [
        "SELECT 'is_night_transaction', count_if(coalesce(is_night_transaction IS NULL, false)), COUNT(is_night_transaction), "
        "CAST(MIN(CAST(is_night_transaction AS INTEGER)) AS DOUBLE), "
        "CAST(MAX(CAST(is_night_transaction AS INTEGER)) AS DOUBLE) FROM clean",
        "SELECT 'card_id', count_if(coalesce(card_id IS NULL, false)), COUNT(card_id), NULL, NULL FROM clean",
        "SELECT 'transaction_ts', count_if(coalesce(transaction_ts IS NULL, false)), COUNT(transaction_ts), NULL, NULL FROM clean",
    ]
)

MODEL_INPUT_VIOLATIONS = _with(*_CLEAN_CHAIN) + "\n" + "\nUNION ALL\n".join(
    [
        "SELECT id, 'null_time' AS reason, card_id, amount FROM clean WHERE transaction_ts IS NULL",
        "SELECT id, 'log_undefined', card_id, amount FROM clean WHERE transaction_amount_log IS NULL",
        "SELECT id, 'null_component', card_id, amount FROM clean WHERE "
        + " OR ".join(f"v{i} IS NULL" for i in range(1, 29)),
    ]
)

LOAD_QUALITY_AUDIT = _with(DEDUP_CTE) + """,
kept AS (SELECT source_file, COUNT(*) AS k FROM dedup GROUP BY 1)
SELECT r.source_file, COUNT(*) AS row_count, MIN(txn_id) AS first_txn_id, MAX(txn_id) AS last_txn_id,
  MIN(raw_loaded_at) AS raw_loaded_at,
  COUNT(*) - coalesce(ANY_VALUE(k.k), 0) AS copy_rows,
  count_if(coalesce(time_seconds IS NULL, false)) AS null_time_rows,
  count_if(coalesce(amount IS NULL, false)) AS null_amount_rows,
  count_if(coalesce(class IS NULL, false)) AS null_class_rows,
  count_if(coalesce(card_ref IS NULL, false)) AS null_card_rows,
  count_if(coalesce(""" + " OR ".join(f"v{i} IS NULL" for i in range(1, 29)) + """, false)) AS null_component_rows,
  count_if(coalesce(class = 1, false)) AS fraud_rows,
  MIN(time_seconds) AS min_time_seconds,
  MAX(time_seconds) AS max_time_seconds
FROM card_txn_raw r LEFT JOIN kept k ON r.source_file = k.source_file
GROUP BY r.source_file"""

# Columns of the correlation report, in order (amount, then the model features).
_CORR_COLS = [
    "amount", "transaction_amount_log", "transaction_hour", "is_night_transaction",
    "transactions_per_user_last_24h", "avg_amount_last_7days",
] + [f"v{i}" for i in range(1, 29)]


def _corr_expr(a: str, b: str, same: bool) -> str:
    both = f"({a} IS NOT NULL AND {b} IS NOT NULL)"
    xa = f"CASE WHEN {both} THEN {a} END"
    xb = f"CASE WHEN {both} THEN {b} END"
    defined = f"count({xa}) >= 2 AND max({xa}) > min({xa}) AND max({xb}) > min({xb})"
    value = "1.0" if same else f"greatest(-1.0, least(1.0, corr({xa}, {xb})))"
    return f"CASE WHEN {defined} THEN {value} END"


def _correlation_sql() -> str:
    cols = {c: (f"CAST({c} AS INTEGER)" if c == "is_night_transaction" else c) for c in _CORR_COLS}
    exprs = []
    names = []
    for j, b in enumerate(_CORR_COLS):
        for i, a in enumerate(_CORR_COLS):
            exprs.append(f"{_corr_expr(cols[a], cols[b], i == j)} AS \"p_{i}_{j}\"")
            names.append((i, j, a, b))
    values = ", ".join(f"({i}, {j}, '{a}', '{b}')" for i, j, a, b in names)
    return (
        _with(*_CLEAN_CHAIN)
        + ",\nwide AS (SELECT "
        + ",\n  ".join(exprs)
        + " FROM clean),\nlong AS (FROM wide UNPIVOT INCLUDE NULLS (v FOR k IN ("
        + ", ".join(f'"p_{i}_{j}"' for i, j, _, _ in names)
        + "))),\n"
        + f"pairs(i, j, variable_1, variable_2) AS (VALUES {values})\n"
        + "SELECT p.variable_1, p.variable_2, CAST(l.v AS DOUBLE) AS correlation_value\n"
        + "FROM pairs p JOIN long l ON l.k = 'p_' || p.i || '_' || p.j ORDER BY p.j, p.i"
    )


CORRELATION_MATRIX_LONG = _correlation_sql()

STRONGEST_CORRELATIONS = (
    "WITH corr_long AS ("
    + CORRELATION_MATRIX_LONG.replace("ORDER BY p.j, p.i", "")
    + "),\npos(name, idx) AS (VALUES "
    + ", ".join(f"('{c}', {i})" for i, c in enumerate(_CORR_COLS))
    + """)
SELECT c.variable_1, c.variable_2, c.correlation_value,
  CAST(row_number() OVER (ORDER BY abs(c.correlation_value) DESC, p1.idx, p2.idx) AS INTEGER) AS pair_rank
FROM corr_long c JOIN pos p1 ON p1.name = c.variable_1 JOIN pos p2 ON p2.name = c.variable_2
WHERE p1.idx < p2.idx AND c.correlation_value IS NOT NULL
ORDER BY abs(c.correlation_value) DESC, p1.idx, p2.idx LIMIT 10"""
)

# Single-feature rule scorers on held-out rows (ids that are multiples of 4).
_RULE_SCORES = """,
test AS (SELECT * FROM clean WHERE id % 4 = 0),
scores AS (
  SELECT 'v14_score' AS name, id, class AS label, round_even(1.0 / (1.0 + exp(v14 + 3.0)) * 1000.0, 0) / 1000.0 AS p FROM test
  UNION ALL
  SELECT 'v12_score', id, class, round_even(1.0 / (1.0 + exp(v12 + 3.0)) * 1000.0, 0) / 1000.0 FROM test
  UNION ALL
  SELECT 'v4_score', id, class, round_even(1.0 / (1.0 + exp(3.0 - v4)) * 1000.0, 0) / 1000.0 FROM test
),
cm AS (
  SELECT name,
    count_if(coalesce(label = 1 AND p > 0.5, false)) AS tp, count_if(coalesce(label = 0 AND p > 0.5, false)) AS fp,
    count_if(coalesce(label = 1 AND NOT p > 0.5, false)) AS fn, count_if(coalesce(label = 0 AND NOT p > 0.5, false)) AS tn
  FROM scores GROUP BY name
),
metrics AS (
  SELECT name, tp, fp, fn, tn,
    coalesce(CAST(tp + tn AS DOUBLE) / NULLIF(tp + fp + fn + tn, 0), 0.0) AS accuracy,
    coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0.0) AS precision,
    coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0.0) AS recall,
    coalesce(CAST(2 * tp AS DOUBLE) / NULLIF(2 * tp + fp + fn, 0), 0.0) AS f1
  FROM cm
),
per_value AS (
  SELECT name, p, count_if(coalesce(label = 1, false)) AS pos, count_if(coalesce(label = 0, false)) AS neg FROM scores GROUP BY name, p
),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY name ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
  FROM per_value
),
auc AS (
  SELECT name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
      THEN (sum(pos * b) + 0.5 * sum(pos * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
  FROM below GROUP BY name
)"""

CLASSIFICATION_METRICS = _with(*_CLEAN_CHAIN) + _RULE_SCORES + "\nSELECT * FROM metrics"

ROC_AUC_BY_MODEL = _with(*_CLEAN_CHAIN) + _RULE_SCORES + "\nSELECT * FROM auc"

BEST_MODEL = _with(*_CLEAN_CHAIN) + _RULE_SCORES + """
SELECT a.name, a.roc_auc, m.accuracy, m.f1 FROM auc a JOIN metrics m USING (name)
ORDER BY a.roc_auc DESC NULLS LAST, a.name LIMIT 1"""

AVERAGE_ROC_AUC = _with(*_CLEAN_CHAIN) + _RULE_SCORES + """
SELECT count(roc_auc) AS models, avg(roc_auc) AS average_roc_auc FROM auc"""

REQUEST_DEDUP = """
SELECT request_id, received_at, card_ref, time_seconds, """ + _V + """, amount
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM txn_to_score
) WHERE rn = 1"""

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_FIELD_NAMES = ["time_seconds"] + [f"v{i}" for i in range(1, 29)] + ["amount"]

# Accepted landed lines, without the two run-dependent columns (load_id and
# raw_loaded_at are compared separately: load_id is the line's rank).
LANDED_LINES = f"""
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM txn_csv_lines),
data AS (
  SELECT file_name, line_no,
    list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                   lambda x: nullif(trim(regexp_replace(trim(x), '^"(.*)"$', '\\1')), '')) AS g
  FROM d WHERE line_no > 1
),
checked AS (
  SELECT *, len(g) = 31
    AND list_aggregate(list_transform(list_slice(g, 1, 30),
                       lambda x: x IS NULL OR regexp_full_match(x, '{_DECIMAL}')), 'bool_and')
    AND (g[31] IS NULL OR regexp_full_match(g[31], '{_INTEGER}')) AS ok
  FROM data
),
good_files AS (SELECT file_name FROM checked GROUP BY file_name HAVING bool_and(ok))
SELECT CAST(row_number() OVER (ORDER BY c.file_name, c.line_no) AS BIGINT) AS load_id,
  c.file_name, CAST(c.line_no AS INTEGER) AS line_no,
  {", ".join(f"CAST(g[{i + 1}] AS DOUBLE) AS {n}" for i, n in enumerate(_FIELD_NAMES))},
  CAST(g[31] AS INTEGER) AS class
FROM checked c JOIN good_files USING (file_name)"""

STREAM_CARD_VELOCITY = _with(DEDUP_CTE) + """,
timed AS (SELECT *, 1356998400000000 + CAST(round(time_seconds * 1000000.0) AS BIGINT) AS ts_us FROM dedup)
SELECT txn_id, card_ref, make_timestamp(ts_us) AS transaction_ts,
  COUNT(*) OVER (PARTITION BY card_ref ORDER BY ts_us
                 RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW) AS txn_count_24h
FROM timed WHERE card_ref IS NOT NULL AND ts_us IS NOT NULL"""

STREAM_HOURLY_FRAUD_SUMMARY = _with(DEDUP_CTE) + """,
timed AS (SELECT *, 1356998400000000 + CAST(round(time_seconds * 1000000.0) AS BIGINT) AS ts_us FROM dedup
          WHERE time_seconds IS NOT NULL)
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts_us / 86400000000) AS INTEGER) AS DATE) AS date,
  CAST(floor(ts_us / 3600000000) % 24 AS INTEGER) AS transaction_hour,
  COUNT(*) AS total_transactions,
  count_if(coalesce(class = 1, false)) AS fraud_transactions,
  CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount,
  MAX(amount) AS max_amount, MIN(amount) AS min_amount,
  CAST(count_if(coalesce(class = 1, false)) AS DOUBLE) / COUNT(*) AS fraud_rate,
  CASE WHEN CAST(floor(ts_us / 3600000000) % 24 AS INTEGER) BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night
FROM timed GROUP BY 1, 2"""

STREAM_NIGHT_ALERTS = _with(DEDUP_CTE) + """,
timed AS (SELECT *, 1356998400000000 + CAST(round(time_seconds * 1000000.0) AS BIGINT) AS ts_us FROM dedup)
SELECT txn_id, card_ref, make_timestamp(ts_us) AS transaction_ts, amount
FROM timed WHERE ts_us IS NOT NULL AND CAST(floor(ts_us / 3600000000) % 24 AS INTEGER) BETWEEN 0 AND 5"""

CARD_REF_SPELLING_VARIANTS = _with(DEDUP_CTE) + """,
per_spelling AS (
  SELECT lower(trim(card_ref)) AS normalized_ref, card_ref, COUNT(*) AS rows
  FROM dedup WHERE card_ref IS NOT NULL GROUP BY 1, 2
),
spellings AS (SELECT normalized_ref, COUNT(*) AS variants FROM per_spelling GROUP BY 1 HAVING COUNT(*) > 1)
SELECT p.normalized_ref, p.card_ref AS variant, p.rows, s.variants
FROM per_spelling p JOIN spellings s USING (normalized_ref)"""

CARD_FRAUD_BURSTS = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE, FEATURES_CTE) + """,
frauds AS (
  SELECT card_ref, ts_us, transaction_ts,
    COUNT(*) OVER (PARTITION BY card_ref ORDER BY ts_us
                   RANGE BETWEEN 259200000000 PRECEDING AND CURRENT ROW) AS w
  FROM features WHERE class = 1 AND card_ref IS NOT NULL AND ts_us IS NOT NULL
)
SELECT card_ref, COUNT(*) AS fraud_transactions, MAX(w) AS max_frauds_72h,
  MIN(transaction_ts) AS first_fraud_ts, MAX(transaction_ts) AS last_fraud_ts
FROM frauds GROUP BY card_ref"""

CARD_REF_SUMMARY_NORMALIZED = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE, FEATURES_CTE) + """,
folded AS (SELECT *, lower(trim(card_ref)) AS ref FROM features),
overall AS (SELECT CAST(count_if(coalesce(class = 1, false)) AS DOUBLE) / COUNT(*) AS rate FROM features),
by_ref AS (
  SELECT ref AS card_ref, COUNT(*) AS total_transactions,
    CAST(SUM(class) AS BIGINT) AS fraud_transactions,
    CAST(SUM(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / COUNT(amount) AS avg_amount,
    MAX(amount) AS max_amount, MAX(transaction_ts) AS last_tx_ts,
    CAST(SUM(class) AS DOUBLE) / COUNT(*) AS fraud_rate,
    COUNT(DISTINCT card_ref) AS spellings,
    count_if(card_ref <> ref) AS faulty_transactions,
    count_if(card_ref <> ref AND class = 1) AS faulty_frauds
  FROM folded WHERE ref IS NOT NULL GROUP BY ref
)
SELECT b.card_ref, total_transactions, fraud_transactions, avg_amount, max_amount, last_tx_ts, fraud_rate,
  CASE WHEN b.fraud_rate > o.rate THEN 1 ELSE 0 END AS is_risky, spellings, faulty_transactions, faulty_frauds
FROM by_ref b CROSS JOIN overall o"""

LATE_ARRIVAL_REPORT = f"""
WITH counted AS (
  SELECT * FROM card_txn_raw
  QUALIFY row_number() OVER (PARTITION BY time_seconds, {_V}, amount ORDER BY txn_id) = 1
),
timed AS (
  SELECT source_file, coalesce(class, 0) AS class,
    CAST(raw_loaded_at AS DATE) - 1 - (DATE '2013-01-01' + CAST(floor(time_seconds / 86400) AS INT)) AS days
  FROM counted WHERE time_seconds IS NOT NULL
)
SELECT f.source_file, COUNT(t.days) AS timed_rows,
  COUNT(*) FILTER (days BETWEEN 1 AND 5) AS late_rows,
  COUNT(*) FILTER (days > 5) AS later_rows,
  COUNT(*) FILTER (days BETWEEN 1 AND 5 AND class = 1) AS late_frauds,
  avg(CASE WHEN days BETWEEN 1 AND 5 THEN CAST(class = 1 AS INT) END) AS late_fraud_rate,
  avg(CASE WHEN days <= 0 THEN CAST(class = 1 AS INT) END) AS punctual_fraud_rate
FROM (SELECT DISTINCT source_file FROM card_txn_raw) f LEFT JOIN timed t USING (source_file)
GROUP BY f.source_file"""

REQUEST_LATENCY_PROFILE = """
WITH arrivals AS (
  SELECT DISTINCT request_id, received_at, time_seconds FROM txn_to_score WHERE time_seconds IS NOT NULL
),
timed AS (
  SELECT CAST(round(time_seconds * 1000000) AS BIGINT) AS event,
    epoch_us(received_at) - epoch_us(TIMESTAMP '2013-01-01') AS received
  FROM arrivals
)
SELECT DATE '2013-01-01' + CAST(event // 86400000000 AS INT) AS date,
  CAST(event // 3600000000 % 24 AS INT) AS transaction_hour,
  COUNT(*) AS arrivals,
  MIN(received - event) / 1e6 AS min_delay_s,
  quantile_disc(received - event, 0.5) / 1e6 AS p50_delay_s,
  quantile_disc(received - event, 0.9) / 1e6 AS p90_delay_s,
  quantile_disc(received - event, 0.99) / 1e6 AS p99_delay_s,
  MAX(received - event) / 1e6 AS max_delay_s
FROM timed GROUP BY 1, 2"""

PRECISION_RECALL_CURVE = _with(*_CLEAN_CHAIN) + _RULE_SCORES + """,
flags AS (
  SELECT t.name, t.p AS threshold, CAST(sum(s.pos + s.neg) AS BIGINT) AS flagged_rows, CAST(sum(s.pos) AS BIGINT) AS caught_frauds
  FROM per_value t JOIN per_value s ON s.name = t.name AND s.p >= t.p GROUP BY ALL
),
curve AS (
  SELECT f.*, caught_frauds / flagged_rows AS precision, coalesce(caught_frauds / nullif(a.positives, 0), 0) AS recall,
    2 * caught_frauds / (flagged_rows + a.positives) AS f1
  FROM flags f JOIN (SELECT name, sum(pos) AS positives FROM per_value WHERE p IS NOT NULL GROUP BY name) a USING (name)
)
SELECT *, row_number() OVER (PARTITION BY name ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM curve"""

# The isotonic fit at a score is the largest, over all starts up to it, of the
# smallest mean from that start to any end at or after it.
PROBABILITY_CALIBRATION = _with(*_CLEAN_CHAIN) + _RULE_SCORES + """,
runs AS (
  SELECT *, sum(pos + neg) OVER w AS n, sum(pos) OVER w AS k FROM per_value WHERE p IS NOT NULL
  WINDOW w AS (PARTITION BY name ORDER BY p)
),
means AS (
  SELECT a.name, a.p AS first_p, b.p AS last_p, (b.k - a.k + a.pos) / (b.n - a.n + a.pos + a.neg) AS mean
  FROM runs a JOIN runs b ON b.name = a.name AND b.p >= a.p
),
smallest AS (
  SELECT name, first_p, last_p AS p, min(mean) OVER (PARTITION BY name, first_p ORDER BY last_p DESC) AS m FROM means
)
SELECT name, p, any_value(r.pos + r.neg) AS test_rows, any_value(r.pos) AS fraud_rows, max(m) AS calibrated_probability
FROM smallest JOIN runs r USING (name, p) GROUP BY name, p"""

REQUEST_FEATURE_DRIFT = f"""
WITH history AS ({DEDUP_RAW_TRANSACTIONS}), requests AS ({REQUEST_DEDUP}),
long AS (
  SELECT 'h' AS side, feature, value FROM (SELECT {_V}, amount FROM history) UNPIVOT INCLUDE NULLS (value FOR feature IN ({_V}, amount))
  UNION ALL
  SELECT 'r', feature, value FROM (SELECT {_V}, amount FROM requests) UNPIVOT INCLUDE NULLS (value FOR feature IN ({_V}, amount))
),
totals AS (
  SELECT feature, count(*) FILTER (side = 'h') AS h_rows, count(*) FILTER (side = 'r') AS r_rows,
    count(value) FILTER (side = 'h') AS h, count(value) FILTER (side = 'r') AS r,
    avg(value) FILTER (side = 'h') AS history_mean, avg(value) FILTER (side = 'r') AS request_mean
  FROM long GROUP BY feature
),
cumulative AS (
  SELECT feature, count(*) FILTER (side = 'h') OVER w AS h_below, count(*) FILTER (side = 'r') OVER w AS r_below
  FROM long WHERE value IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, any_value(1 - h / h_rows) AS history_null_share, any_value(1 - r / r_rows) AS request_null_share,
  any_value(history_mean) AS history_mean, any_value(request_mean) AS request_mean,
  max(abs(h_below / h - r_below / r)) AS ks_distance
FROM totals LEFT JOIN cumulative USING (feature) GROUP BY feature"""


_FOLDED = """,
folded AS (
  SELECT txn_id, lower(trim(card_ref, ' ')) AS card_ref, amount, class,
    1356998400000000 + CAST(round(time_seconds * 1000000.0) AS BIGINT) AS ts_us
  FROM {source} WHERE time_seconds IS NOT NULL
)"""

CARD_TESTING_SIGNALS = _with(DEDUP_CTE) + _FOLDED.format(source="dedup") + """
SELECT f.txn_id, f.card_ref, make_timestamp(f.ts_us) AS transaction_ts, f.amount,
  count(o.txn_id) AS same_amount_payments,
  count(DISTINCT o.card_ref) AS same_amount_cards,
  count(DISTINCT o.card_ref) FILTER (WHERE o.class = 1) AS same_amount_fraud_cards
FROM folded f LEFT JOIN folded o
  ON o.amount = f.amount AND o.ts_us BETWEEN f.ts_us - 3600000000 AND f.ts_us
  AND o.card_ref IS NOT NULL AND o.card_ref IS DISTINCT FROM f.card_ref
WHERE f.class = 1 AND f.amount IS NOT NULL
GROUP BY ALL"""

REQUEST_PREVIOUS_PAYMENT = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE) + _FOLDED.format(source="filled") + """,
requests AS (
  SELECT request_id, lower(trim(card_ref, ' ')) AS card_ref, amount,
    1356998400000000 + CAST(round(time_seconds * 1000000.0) AS BIGINT) AS ts_us
  FROM txn_to_score QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
)
SELECT r.request_id, r.card_ref, make_timestamp(r.ts_us) AS transaction_ts, r.amount,
  p.txn_id AS previous_txn_id, make_timestamp(p.ts_us) AS previous_ts, p.amount AS previous_amount,
  p.class AS previous_class, (r.ts_us - p.ts_us) / 1000000.0 AS seconds_since_previous
FROM requests r LEFT JOIN folded p ON p.card_ref = r.card_ref AND p.ts_us < r.ts_us
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY p.ts_us DESC NULLS LAST, p.txn_id DESC) = 1"""

CARD_SEQUENCE_FEATURES = _with(DEDUP_CTE, MEDIANS_CTE, FILLED_CTE) + _FOLDED.format(source="filled") + """
SELECT txn_id, card_ref, make_timestamp(ts_us) AS transaction_ts,
  row_number() OVER card - 1 AS prior_payments,
  (ts_us - lag(ts_us) OVER card) / 1000000.0 AS seconds_since_previous,
  coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) OVER last10 AS DOUBLE) / NULLIF(count(amount) OVER last10, 0), 0.0) AS avg_amount_prior_10
FROM folded WHERE card_ref IS NOT NULL
WINDOW card AS (PARTITION BY card_ref ORDER BY ts_us, txn_id),
  last10 AS (PARTITION BY card_ref ORDER BY ts_us, txn_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

FRAUD_CUBE = _with(*_CLEAN_CHAIN) + """,
banded AS (
  SELECT *, CAST(transaction_ts AS DATE) AS date,
    CAST(CASE WHEN amount >= 10000 THEN 10000 WHEN amount >= 1000 THEN 1000 WHEN amount >= 100 THEN 100
      WHEN amount >= 10 THEN 10 WHEN amount >= 1 THEN 1 WHEN amount >= 0 THEN 0 END AS INTEGER) AS amount_band
  FROM clean
)
SELECT concat_ws(',',
    CASE WHEN grouping(date) = 0 THEN 'date' END,
    CASE WHEN grouping(transaction_hour) = 0 THEN 'transaction_hour' END,
    CASE WHEN grouping(is_night_transaction) = 0 THEN 'is_night_transaction' END,
    CASE WHEN grouping(amount_band) = 0 THEN 'amount_band' END) AS grouped_by,
  date, transaction_hour, is_night_transaction, amount_band,
  count(*) AS total_transactions,
  count(*) FILTER (WHERE class = 1) AS fraud_transactions,
  count(*) FILTER (WHERE class = 1) / count(*) AS fraud_rate,
  coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) FILTER (WHERE class = 1) AS DOUBLE), 0.0) AS fraud_amount,
  count(DISTINCT card_id) AS cards
FROM banded
GROUP BY CUBE (date, transaction_hour, is_night_transaction, amount_band)"""
