"""Reference SQL for DuckDB: the same results stated directly over the raw tables.

Each constant is a complete query over the views ``log_files``, ``log_lines`` and
``log_events`` (the Parquet tables registered under their names). They restate the rules pairwise and row by row,
without the Spark plans' shortcuts (aggregating before joins, segmented windows), so the
tests can compare the two. DuckDB's regular expressions have no lookahead, so entry starts
are marked with a separator character before the text is split.
"""

TS = r"\d{4}-\d{2}-\d{2}T[0-9:.]+Z"
HEADER = (
    r"^(" + TS + r")(?:\s+(\S+))?(?:\s+RequestId:\s*([\w-]+))?(?:\s+Version:\s*(\S+))?"
    r"(?:\t(" + TS + r"))?(?:\t([\w-]+))?(?:\t(\w+))?"
)


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


DEFAULT_GROUPS = {"time": 1, "category": 2, "req_id": 3, "ver": 4, "secondary_time": 5, "secondary_req_id": 6, "level": 7}


def _header_cte(time_expr: str | None = None, extra: str = "", header: str = HEADER, groups: dict | None = None) -> str:
    """``entries`` from a CTE ``kept(source_file, entry_index, body[, ...])``: header fields and message."""
    h = _q(header)
    g = groups or DEFAULT_GROUPS

    def field(i: int) -> str:
        return f"nullif(regexp_extract(line1, {h}, {i}), '')"

    time = time_expr or f"timezone('UTC', try_cast({field(g['time'])} AS TIMESTAMPTZ))"
    return f"""
lined AS (
  SELECT *, split_part(body, chr(10), 1) AS line1,
         CASE WHEN strpos(body, chr(10)) > 0 THEN substr(body, strpos(body, chr(10))) ELSE '' END AS rest
  FROM kept
),
entries AS (
  SELECT {time} AS time,
         {field(g['category'])} AS category, {field(g['req_id'])} AS req_id, {field(g['ver'])} AS ver,
         timezone('UTC', try_cast({field(g['secondary_time'])} AS TIMESTAMPTZ)) AS secondary_time,
         {field(g['secondary_req_id'])} AS secondary_req_id, {field(g['level'])} AS level,
         CASE WHEN regexp_extract(line1, {h}, 0) = '' THEN line1
              ELSE regexp_replace(substr(line1, length(regexp_extract(line1, {h}, 0)) + 1), '^\\s+|\\s+$', '', 'g')
         END || rest AS message,
         source_file, entry_index,
         regexp_extract(line1, {h}, 0) <> '' AS header_matched{extra}
  FROM lined
)"""


def _entries_cte(where_objects: str, source: str = "log_files", header: str = HEADER, groups: dict | None = None) -> str:
    return f"""
objects AS (
  SELECT source_file, regexp_replace(regexp_replace(text, '\\r\\n', chr(10), 'g'), '\\r', chr(10), 'g') AS text
  FROM {source} {where_objects}
),
marked AS (
  SELECT source_file, string_split(regexp_replace(text, {_q('(?m)^(' + TS + ')')}, chr(30) || '\\1', 'g'), chr(30)) AS parts
  FROM objects
),
pieces AS (
  SELECT source_file, unnest(parts) AS chunk, unnest(generate_series(1, len(parts))) AS pos FROM marked
),
kept AS (
  SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY pos) - 1 AS INTEGER) AS entry_index,
         regexp_replace(chunk, '\\n$', '') AS body
  FROM pieces WHERE regexp_matches(chunk, '\\S')
),""" + _header_cte(header=header, groups=groups)


# Delivered events, each event id once, as entries: the event time in front of the message.
EVENT_ENTRIES = """
events AS (SELECT DISTINCT ON (event_id) * FROM log_events),
kept AS (
  SELECT log_group || '/' || log_stream AS source_file, CAST(NULL AS INTEGER) AS entry_index,
         regexp_replace(
           strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%gZ') || ' '
           || regexp_replace(regexp_replace(message, '\\r\\n', chr(10), 'g'), '\\r', chr(10), 'g'),
           '\\n$', '') AS body,
         timezone('UTC', event_time) AS event_time, timezone('UTC', ingest_time) AS ingest_time, log_group, event_id
  FROM events
),""" + _header_cte("event_time", ", event_id, ingest_time, log_group")


ENTRIES_OF_LOG_OBJECTS = _entries_cte("WHERE suffix(source_file, '.gz')")

FIELDS = [
    ("transaction_id", "id", "text"), ("type", "type", "text"), ("source", "source", "text"),
    ("action", "action", "text"), ("user_id", "userId", "text"), ("payment_balance", "paymentBalance", "int"),
    ("update_payment_balance", "updatePaymentBalance", "bool"), ("metadata", "metadata", "text"),
    ("currency", "currency", "text"), ("amount", "amount", "float"), ("vat", "vat", "float"),
    ("old_balance", "oldBalance", "int"), ("new_balance", "newBalance", "int"),
]


def _field_pattern(name: str, kind: str, exact: bool) -> str:
    value = {"text": "'([^']*)'", "int": r"(\d+)", "float": r"(\d+\.?\d*)", "bool": "(true|false)"}[kind]
    if exact and kind in ("int", "float"):
        value = r"(-?\d+(?:\.\d+)?)"
    return (r"\b" if exact else "") + f"{name}: {value}"


def _transactions_cte(name: str, exact: bool, extra: str = "") -> str:
    cols = []
    for out, text_name, kind in FIELDS:
        p = _q(_field_pattern(text_name, kind, exact))
        value = f"CASE WHEN regexp_matches(message, {p}) THEN regexp_extract(message, {p}, 1) END"
        if kind in ("int", "float"):
            value = f"try_cast({value} AS DECIMAL(20,6))"
        elif kind == "bool":
            value = f"({value} = 'true')"
        cols.append(f"{value} AS {out}")
    id_pattern = _q(_field_pattern("id", "text", exact))
    return f"""
{name} AS (
  SELECT {', '.join(cols)}, secondary_req_id AS request_id, time, source_file, entry_index{extra}
  FROM entries WHERE regexp_matches(message, {id_pattern})
)"""


SYNC_PARITY = r"(?s)userId:\s*'([^']+)'.*?subscriptionBalance:\s*(\d+).*?paymentBalance:\s*(\d+)"
SYNC_EXACT = r"(?s)userId:\s*'([^']+)'.*?subscriptionBalance:\s*(-?\d+(?:\.\d+)?).*?paymentBalance:\s*(-?\d+(?:\.\d+)?)"


def _sync_cte(name: str, pattern: str, extra: str = "") -> str:
    p = _q(pattern)
    return f"""
{name} AS (
  SELECT request_id, regexp_extract(message, {p}, 1) AS user_id,
         try_cast(regexp_extract(message, {p}, 2) AS DECIMAL(20,6)) AS subscription_balance,
         try_cast(regexp_extract(message, {p}, 3) AS DECIMAL(20,6)) AS payment_balance,
         time, source_file, entry_index{extra}
  FROM errors WHERE regexp_matches(message, {p})
)"""


def _errors_cte(extra: str = "") -> str:
    return f"""
errors AS (
  SELECT time, secondary_req_id AS request_id, message, source_file, entry_index{extra}
  FROM entries WHERE upper(coalesce(level, '')) = 'ERROR' OR regexp_matches(message, '(?i)\\berror\\b')
)"""


PARSED = ",".join([
    ENTRIES_OF_LOG_OBJECTS,
    _transactions_cte("tx_parity", False),
    _transactions_cte("tx_exact", True),
    _errors_cte(),
    _sync_cte("sync_parity", SYNC_PARITY),
    _sync_cte("sync_exact", SYNC_EXACT),
])
WITH = "WITH " + PARSED

ENTRY_COLUMNS = "time, category, req_id, ver, secondary_time, secondary_req_id, level, message, source_file, entry_index"
TX_COLUMNS = (
    "transaction_id, type, source, action, user_id, payment_balance, update_payment_balance, metadata, currency, "
    "amount, vat, old_balance, new_balance, request_id, time, source_file, entry_index"
)
ORDER = "time NULLS LAST, source_file, entry_index"

PARSE_ENTRIES_SQL = "WITH " + _entries_cte("") + f"\nSELECT {ENTRY_COLUMNS} FROM entries"

# A file given as lines: its lines in line-number order, each without a trailing carriage
# return, joined by line feeds (repeated rows are copies and count once).
LINE_FILES = """(
  SELECT source_file, string_agg(regexp_replace(line, '\\r$', ''), chr(10) ORDER BY line_no) AS text
  FROM (SELECT DISTINCT source_file, line_no, line FROM log_lines) GROUP BY source_file
)"""
PARSE_LOG_LINES_SQL = "WITH " + _entries_cte("", LINE_FILES) + f"\nSELECT {ENTRY_COLUMNS} FROM entries"
READ_LOG_FOLDER_SQL = WITH + f"\nSELECT {ENTRY_COLUMNS} FROM entries"
ENTRY_COUNT_SQL = WITH + "\nSELECT count(*) AS entries FROM entries"
EXTRACT_TRANSACTIONS_SQL = WITH + f"\nSELECT {TX_COLUMNS} FROM tx_parity"
EXTRACT_TRANSACTIONS_EXACT_SQL = WITH + f"\nSELECT {TX_COLUMNS} FROM tx_exact"
EXTRACT_ERRORS_SQL = WITH + "\nSELECT * FROM errors"
EXTRACT_SYNC_ERRORS_SQL = WITH + "\nSELECT * FROM sync_parity"
EXTRACT_SYNC_ERRORS_EXACT_SQL = WITH + "\nSELECT * FROM sync_exact"

ENTRIES_PER_FILE_SQL = WITH + """
SELECT o.source_file, count(e.source_file) AS entries, count(e.time) AS timed_entries,
       min(e.time) AS first_time, max(e.time) AS last_time
FROM log_files o LEFT JOIN entries e USING (source_file)
WHERE suffix(o.source_file, '.gz') GROUP BY o.source_file"""

SORTED_ENTRIES_SQL = WITH + f"""
SELECT {ENTRY_COLUMNS}, row_number() OVER (ORDER BY {ORDER}) AS seq FROM entries"""

QUARANTINE_UNPARSED_ENTRIES_SQL = WITH + """
SELECT source_file, entry_index, CASE WHEN header_matched THEN 'bad_time' ELSE 'no_header' END AS reason, message
FROM entries WHERE time IS NULL"""

ENTRY_SHAPES_SQL = WITH + """
SELECT CASE WHEN time IS NULL AND category IS NULL THEN 'no_header'
            WHEN category IN ('INIT_START', 'START', 'END', 'REPORT') THEN category
            WHEN starts_with(category, '{') THEN 'metric'
            WHEN level IS NOT NULL THEN 'application' ELSE 'other' END AS shape,
       count(*) AS entries
FROM entries GROUP BY 1"""

LEVEL_COUNTS_SQL = WITH + """
SELECT upper(coalesce(e.level, '')) AS level_norm, count(*) AS entries, count(x.entry_index) AS errors
FROM entries e LEFT JOIN errors x USING (source_file, entry_index) GROUP BY 1"""

BALANCE_SYNC_REPORT_SQL = WITH + """,
links AS (
  SELECT t.user_id, t.type, t.amount, s.time AS error_time
  FROM tx_parity t JOIN sync_parity s ON t.user_id = s.user_id AND t.request_id IS NOT DISTINCT FROM s.request_id
),
per_user AS (
  SELECT user_id, count(*) AS total_transactions,
         coalesce(first(currency ORDER BY time NULLS LAST, source_file, entry_index) FILTER (WHERE currency IS NOT NULL), '0') AS currency
  FROM tx_parity WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT p.user_id, p.total_transactions, p.currency, count(*) AS total_error_transactions,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.type = 'DEBIT'), 0) AS DECIMAL(30,6)) AS total_debit_loss,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.type = 'CREDIT'), 0) AS DECIMAL(30,6)) AS total_credit_loss,
       min(l.error_time) AS first_error_time
FROM per_user p JOIN links l USING (user_id)
GROUP BY p.user_id, p.total_transactions, p.currency"""

BALANCE_SYNC_REPORT_EXACT_TAIL = """,
first_errors AS (
  SELECT request_id, user_id, min(time) AS error_time FROM sync_exact WHERE request_id IS NOT NULL GROUP BY 1, 2
),
tx AS (SELECT *, coalesce(currency, 'UNKNOWN') AS cur FROM tx_exact WHERE user_id IS NOT NULL),
linked AS (SELECT t.*, f.error_time FROM tx t JOIN first_errors f USING (request_id, user_id))
SELECT t.user_id, t.total_transactions, t.cur AS currency, count(*) AS total_error_transactions,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.type = 'DEBIT'), 0) AS DECIMAL(30,6)) AS total_debit_loss,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.type = 'CREDIT'), 0) AS DECIMAL(30,6)) AS total_credit_loss,
       min(l.error_time) AS first_error_time
FROM (SELECT user_id, cur, count(*) AS total_transactions FROM tx GROUP BY 1, 2) t
JOIN linked l ON l.user_id = t.user_id AND l.cur = t.cur
GROUP BY t.user_id, t.total_transactions, t.cur"""
BALANCE_SYNC_REPORT_EXACT_SQL = WITH + BALANCE_SYNC_REPORT_EXACT_TAIL

ERRORS_OVER_TIME_SQL = WITH + """
SELECT strftime(time, '%Y-%m') AS month, count(*) AS error_count FROM errors WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1"""

SYNC_ERRORS_OVER_TIME_SQL = WITH + """
SELECT strftime(time, '%Y-%m') AS month, count(*) AS error_count FROM sync_exact WHERE time IS NOT NULL GROUP BY 1 ORDER BY 1"""

TOP_ERROR_REASONS_SQL = WITH + """
SELECT t.action, count(*) AS error_count
FROM errors e JOIN tx_parity t ON e.request_id IS NOT DISTINCT FROM t.request_id
WHERE t.action IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1"""

TOP_ERROR_REASONS_EXACT_SQL = WITH + """,
candidates AS (
  SELECT e.source_file, e.entry_index, t.action,
         row_number() OVER (PARTITION BY e.source_file, e.entry_index
                            ORDER BY t.time IS NULL DESC, t.time DESC, t.source_file DESC, t.entry_index DESC) AS r
  FROM errors e JOIN tx_exact t ON e.request_id = t.request_id AND t.action IS NOT NULL
  WHERE (t.time IS NULL, coalesce(t.time, TIMESTAMP '1970-01-01'), t.source_file, t.entry_index)
     <= (e.time IS NULL, coalesce(e.time, TIMESTAMP '1970-01-01'), e.source_file, e.entry_index)
)
SELECT coalesce(c.action, 'UNKNOWN') AS action, count(*) AS error_count
FROM errors e LEFT JOIN candidates c ON c.source_file = e.source_file AND c.entry_index = e.entry_index AND c.r = 1
GROUP BY 1 ORDER BY 2 DESC, 1"""

LOSS_BY_CURRENCY_SQL = (
    "WITH report AS (" + BALANCE_SYNC_REPORT_SQL + ")\n"
    "SELECT currency, CAST(sum(total_debit_loss) AS DECIMAL(30,6)) AS total_debit_loss, "
    "CAST(sum(total_credit_loss) AS DECIMAL(30,6)) AS total_credit_loss FROM report GROUP BY 1 ORDER BY 1"
)
LOSS_BY_CURRENCY_EXACT_SQL = (
    "WITH report AS (" + BALANCE_SYNC_REPORT_EXACT_SQL + ")\n"
    "SELECT currency, CAST(sum(total_debit_loss) AS DECIMAL(30,6)) AS total_debit_loss, "
    "CAST(sum(total_credit_loss) AS DECIMAL(30,6)) AS total_credit_loss FROM report GROUP BY 1 ORDER BY 1"
)

TRANSACTION_SYNC_LINKS_SQL = WITH + """
SELECT t.source_file AS tx_source_file, t.entry_index AS tx_entry_index, s.source_file AS err_source_file,
       s.entry_index AS err_entry_index, t.user_id, t.request_id
FROM tx_parity t JOIN sync_parity s ON t.user_id = s.user_id AND t.request_id IS NOT DISTINCT FROM s.request_id"""

ERROR_TRANSACTION_FANOUT_SQL = WITH + """
SELECT e.request_id, e.errors, coalesce(t.transactions, 0) AS transactions, e.errors * coalesce(t.transactions, 0) AS pairs
FROM (SELECT request_id, count(*) AS errors FROM errors GROUP BY 1) e
LEFT JOIN (SELECT request_id, count(*) AS transactions FROM tx_parity WHERE action IS NOT NULL GROUP BY 1) t
  ON e.request_id IS NOT DISTINCT FROM t.request_id"""

USER_TRANSACTION_TOTALS_SQL = WITH + """
SELECT user_id, count(*) AS transactions,
       first(currency ORDER BY time NULLS LAST, source_file, entry_index) FILTER (WHERE currency IS NOT NULL) AS first_currency,
       count(DISTINCT currency) AS currencies
FROM tx_exact WHERE user_id IS NOT NULL GROUP BY 1"""

DUPLICATE_TRANSACTIONS_SQL = WITH + """
SELECT transaction_id, count(*) AS occurrences, count(DISTINCT source_file) AS files, min(time) AS first_time,
       max(time) AS last_time
FROM tx_exact WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

AFFECTED_USERS_PER_MONTH_SQL = WITH + """
SELECT strftime(time, '%Y-%m') AS month, count(DISTINCT user_id) AS users, count(*) AS sync_errors
FROM sync_exact WHERE time IS NOT NULL GROUP BY 1"""

FAILED_TRANSACTIONS_SQL = WITH + """,
firsts AS (
  SELECT request_id, user_id, time AS error_time, subscription_balance, payment_balance,
         row_number() OVER (PARTITION BY request_id, user_id ORDER BY time NULLS LAST, source_file, entry_index) AS r
  FROM sync_exact WHERE request_id IS NOT NULL
)
SELECT t.source_file, t.entry_index, t.transaction_id, t.user_id, t.request_id, t.type, t.action, t.currency, t.amount,
       f.error_time, f.subscription_balance, f.payment_balance,
       CAST(f.subscription_balance - f.payment_balance AS DECIMAL(21,6)) AS difference
FROM tx_exact t JOIN firsts f ON f.r = 1 AND t.request_id = f.request_id AND t.user_id = f.user_id"""

OVERDRAFT_EVENTS_SQL = WITH + """
SELECT source_file, entry_index, 'negative_new_balance' AS rule, transaction_id, user_id, time, new_balance, payment_balance
FROM tx_exact WHERE new_balance < 0
UNION ALL
SELECT source_file, entry_index, 'negative_payment_balance', transaction_id, user_id, time, new_balance, payment_balance
FROM tx_exact WHERE payment_balance < 0"""

ERRORS_BY_REASON_SQL = WITH + f"""
SELECT CASE WHEN regexp_matches(message, {_q(SYNC_EXACT)}) THEN 'sync' ELSE 'other' END AS error_type,
       regexp_replace(regexp_replace(split_part(message, chr(10), 1), ' \\{{$', ''), '^\\s+|\\s+$', '', 'g') AS reason,
       count(*) AS errors
FROM errors GROUP BY 1, 2"""

PAYMENT_TRENDS_SQL = WITH + """,
monthly AS (
  SELECT user_id, coalesce(currency, 'UNKNOWN') AS currency, strftime(time, '%Y-%m') AS month, count(*) AS transactions,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'DEBIT'), 0) AS DECIMAL(30,6)) AS debits,
         CAST(coalesce(sum(amount) FILTER (WHERE type = 'CREDIT'), 0) AS DECIMAL(30,6)) AS credits,
         last(new_balance ORDER BY time NULLS LAST, source_file, entry_index) AS closing_balance
  FROM tx_exact WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(closing_balance - lag(closing_balance) OVER (PARTITION BY user_id, currency ORDER BY month) AS DECIMAL(21,6)) AS change
FROM monthly"""

REQUEST_SUMMARY_SQL = WITH + """,
req AS (
  SELECT e.*, CASE WHEN category IN ('START', 'END', 'REPORT') THEN req_id ELSE secondary_req_id END AS request_id
  FROM entries e
)
SELECT r.request_id, min(r.time) AS first_time, max(r.time) AS last_time, count(*) AS entries,
       count(t.entry_index) AS transactions, count(x.entry_index) AS errors, count(s.entry_index) AS sync_errors
FROM req r
LEFT JOIN tx_exact t ON t.source_file = r.source_file AND t.entry_index = r.entry_index
LEFT JOIN errors x ON x.source_file = r.source_file AND x.entry_index = r.entry_index
LEFT JOIN sync_exact s ON s.source_file = r.source_file AND s.entry_index = r.entry_index
WHERE r.request_id IS NOT NULL GROUP BY 1"""

OVERDRAFT_TIMELINE_SQL = WITH + """,
ordered AS (
  SELECT *, row_number() OVER w AS seq, lag(time) OVER w AS previous_time,
         min(CASE WHEN subscription_balance < 0 OR payment_balance < 0 THEN time END)
           OVER (PARTITION BY user_id ORDER BY time NULLS LAST, source_file, entry_index
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS onset_time
  FROM sync_exact WINDOW w AS (PARTITION BY user_id ORDER BY time NULLS LAST, source_file, entry_index)
)
SELECT user_id, seq, source_file, entry_index, time, subscription_balance, payment_balance,
       CAST(epoch_us(time) - epoch_us(previous_time) AS DOUBLE) / 1000000 AS seconds_since_previous, onset_time
FROM ordered"""

BALANCE_CONTINUITY_BREAKS_SQL = WITH + """,
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY time NULLS LAST, source_file, entry_index) AS r
    FROM tx_exact WHERE user_id IS NOT NULL) WHERE r = 1
),
chained AS (
  SELECT user_id, coalesce(currency, 'UNKNOWN') AS currency, transaction_id, time,
         lag(transaction_id) OVER w AS previous_transaction_id, old_balance, lag(new_balance) OVER w AS previous_new_balance
  FROM firsts WINDOW w AS (PARTITION BY user_id, coalesce(currency, 'UNKNOWN') ORDER BY time NULLS LAST, source_file, entry_index)
)
SELECT *, CAST(old_balance - previous_new_balance AS DECIMAL(21,6)) AS gap FROM chained
WHERE old_balance IS NOT NULL AND previous_new_balance IS NOT NULL AND old_balance <> previous_new_balance"""

MONTHLY_LOSS_BY_CURRENCY_SQL = WITH + """,
firsts AS (
  SELECT request_id, user_id FROM sync_exact WHERE request_id IS NOT NULL GROUP BY 1, 2
)
SELECT strftime(t.time, '%Y-%m') AS month, coalesce(t.currency, 'UNKNOWN') AS currency, count(*) AS failed,
       CAST(coalesce(sum(t.amount) FILTER (WHERE t.type = 'DEBIT'), 0) AS DECIMAL(30,6)) AS debit_loss,
       CAST(coalesce(sum(t.amount) FILTER (WHERE t.type = 'CREDIT'), 0) AS DECIMAL(30,6)) AS credit_loss
FROM tx_exact t JOIN firsts f USING (request_id, user_id) WHERE t.time IS NOT NULL GROUP BY 1, 2"""

VALIDATE_TRANSACTIONS_SQL = WITH + """
SELECT source_file, entry_index, reason, transaction_id, user_id FROM (
  SELECT *, unnest([
    CASE WHEN user_id IS NULL THEN 'missing_user' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN currency IS NULL THEN 'missing_currency' END,
    CASE WHEN type IS NULL THEN 'missing_type' END,
    CASE WHEN type IS NOT NULL AND type NOT IN ('DEBIT', 'CREDIT') THEN 'unknown_type' END,
    CASE WHEN old_balance IS NOT NULL AND new_balance IS NOT NULL AND amount IS NOT NULL AND (
      (type = 'DEBIT' AND new_balance <> old_balance - amount) OR (type = 'CREDIT' AND new_balance <> old_balance + amount))
      THEN 'balance_mismatch' END]) AS reason
  FROM tx_exact) WHERE reason IS NOT NULL"""

USERS_IN_OVERDRAFT_SQL = WITH + """,
tx AS (
  SELECT user_id, coalesce(currency, 'UNKNOWN') AS currency, new_balance, time, source_file, entry_index
  FROM tx_exact WHERE user_id IS NOT NULL AND new_balance IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, currency ORDER BY time NULLS LAST, source_file, entry_index DESC) AS r,
         row_number() OVER (PARTITION BY user_id, currency ORDER BY time DESC NULLS FIRST, source_file DESC, entry_index DESC) AS back
  FROM tx
),
run AS (
  SELECT user_id, currency, min(back) FILTER (WHERE new_balance >= 0) AS first_ok_back FROM ranked GROUP BY 1, 2
)
SELECT k.user_id, k.currency, k.new_balance AS balance, k.time,
       (SELECT time FROM ranked x WHERE x.user_id = k.user_id AND x.currency = k.currency
          AND x.back = coalesce(n.first_ok_back - 1, (SELECT max(back) FROM ranked y WHERE y.user_id = k.user_id AND y.currency = k.currency))) AS negative_since
FROM ranked k JOIN run n USING (user_id, currency) WHERE k.back = 1 AND k.new_balance < 0"""

# The same tables over delivered events (each event id once).
EVENTS_WITH = "WITH " + ",".join([
    EVENT_ENTRIES,
    _transactions_cte("tx_exact", True, ", event_id"),
    _errors_cte(),
    _sync_cte("sync_exact", SYNC_EXACT),
])

INGEST_LOG_EVENTS_SQL = EVENTS_WITH + f"\nSELECT {ENTRY_COLUMNS}, event_id FROM entries"

STREAM_ERRORS_OVER_TIME_SQL = EVENTS_WITH + """
SELECT strftime(time, '%Y-%m') AS month, count(*) AS error_count FROM errors GROUP BY 1"""

STREAM_LATE_EVENTS_SQL = """
WITH events AS (SELECT DISTINCT ON (event_id) * FROM log_events),
delays AS (
  SELECT log_group, CAST(timezone('UTC', event_time) AS DATE) AS day,
         CAST(epoch_us(ingest_time) - epoch_us(event_time) AS DOUBLE) / 1000000 AS delay
  FROM events
)
SELECT log_group, day, count(*) AS events, count(*) FILTER (WHERE delay > 300) AS late_events,
       max(delay) AS max_delay_seconds
FROM delays GROUP BY 1, 2"""

STREAM_SYNC_ERROR_WINDOWS_SQL = EVENTS_WITH + """
SELECT time_bucket(INTERVAL 10 MINUTE, time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, time) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS sync_errors, count(DISTINCT user_id) AS users
FROM sync_exact GROUP BY 1, 2"""

STREAM_BALANCE_SYNC_SQL = EVENTS_WITH + BALANCE_SYNC_REPORT_EXACT_TAIL

STREAM_TRANSACTION_UPSERT_SQL = EVENTS_WITH + """,
versions AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY time DESC, event_id DESC) AS r,
         count(*) OVER (PARTITION BY transaction_id) AS occurrences
  FROM tx_exact WHERE transaction_id <> ''
)
SELECT transaction_id, user_id, type, action, currency, amount, old_balance, new_balance, request_id, time, occurrences
FROM versions WHERE r = 1"""

ERROR_SPIKES_SQL = WITH + """,
monthly AS (SELECT strftime(time, '%Y-%m') AS month, count(*) AS n FROM errors WHERE time IS NOT NULL GROUP BY 1),
bounds AS (SELECT strptime(min(month), '%Y-%m') AS lo, strptime(max(month), '%Y-%m') AS hi FROM monthly),
months AS (SELECT strftime(d, '%Y-%m') AS month FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) AS g(d)),
filled AS (SELECT m.month, coalesce(x.n, 0) AS error_count FROM months m LEFT JOIN monthly x USING (month)),
scored AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY error_count DESC) AS INTEGER) AS rank,
         CASE WHEN stddev_pop(error_count) OVER () <> 0
              THEN (error_count - avg(error_count) OVER ()) / stddev_pop(error_count) OVER () END AS z_score
  FROM filled
)
SELECT month, error_count, rank, z_score, coalesce(z_score >= 2.0, false) AS spike FROM scored"""

TOP_USERS_BY_LOSS_SQL = "WITH report AS (" + BALANCE_SYNC_REPORT_EXACT_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY total_debit_loss DESC, user_id, currency) AS INTEGER) AS rank,
       user_id, currency, total_debit_loss, total_error_transactions
FROM report ORDER BY rank LIMIT 10"""

REPORT_CHART_DATA_SQL = (
    "WITH monthly AS (" + ERRORS_OVER_TIME_SQL + "), reasons AS (" + TOP_ERROR_REASONS_SQL
    + "), losses AS (" + LOSS_BY_CURRENCY_SQL + """)
SELECT 'errors_over_time' AS chart, 'line' AS kind, 'error_count' AS series, month AS category,
       CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position, CAST(error_count AS DOUBLE) AS value
FROM monthly
UNION ALL
SELECT 'top_error_reasons', 'pie', 'error_count', action,
       CAST(row_number() OVER (ORDER BY error_count DESC, action) AS INTEGER), CAST(error_count AS DOUBLE)
FROM reasons
UNION ALL
SELECT 'loss_by_currency', 'column', s.series, currency, CAST(position AS INTEGER), s.value
FROM (SELECT *, row_number() OVER (ORDER BY currency) AS position FROM losses) l,
     (VALUES ('total_debit_loss'), ('total_credit_loss')) AS v(series_name),
     LATERAL (SELECT v.series_name AS series,
                     CAST(CASE WHEN v.series_name = 'total_debit_loss' THEN l.total_debit_loss
                               ELSE l.total_credit_loss END AS DOUBLE) AS value) AS s""")

WRITE_PARSED_TABLES_SQL = WITH + """
SELECT 'read_log_folder' AS table_name, CAST(time AS DATE) AS day, count(*) AS rows FROM entries GROUP BY 2
UNION ALL SELECT 'extract_transactions_exact', CAST(time AS DATE), count(*) FROM tx_exact GROUP BY 2
UNION ALL SELECT 'extract_errors', CAST(time AS DATE), count(*) FROM errors GROUP BY 2
UNION ALL SELECT 'extract_sync_errors_exact', CAST(time AS DATE), count(*) FROM sync_exact GROUP BY 2"""

RUN_REPORTS_SQL = (
    "WITH report AS (" + BALANCE_SYNC_REPORT_SQL + "), monthly AS (" + ERRORS_OVER_TIME_SQL
    + "), reasons AS (" + TOP_ERROR_REASONS_SQL + "), losses AS (" + LOSS_BY_CURRENCY_SQL + """)
SELECT 'balance_sync_report' AS report, count(*) AS rows FROM report
UNION ALL SELECT 'errors_over_time', count(*) FROM monthly
UNION ALL SELECT 'top_error_reasons', count(*) FROM reasons
UNION ALL SELECT 'loss_by_currency', count(*) FROM losses""")

EXPORT_LOG_FOLDER_ROUND_TRIP_SQL = WITH + """
SELECT o.source_file, count(e.source_file) AS entries, count(e.source_file) AS same, true AS ok
FROM log_files o LEFT JOIN entries e USING (source_file)
WHERE suffix(o.source_file, '.gz') GROUP BY o.source_file"""

INCREMENTAL_FILE_INGEST_SQL = READ_LOG_FOLDER_SQL

# The reasons are counted exactly, so the most frequent 20 are stated directly.
APPROX_TOP_ERROR_REASONS_SQL = WITH + """
SELECT regexp_replace(regexp_replace(split_part(message, chr(10), 1), ' \\{$', ''), '^\\s+|\\s+$', '', 'g') AS reason,
       count(*) AS errors
FROM errors GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20"""

# The application-line grammar of the custom header example: the second timestamp is the
# secondary time. Groups: time, secondary_time, category, req_id, ver, secondary_req_id, level.
APPLICATION_HEADER = (
    r"^(" + TS + r")(?:\s+(?:(" + TS + r")|(\S+)))?(?:\s+RequestId:\s*([\w-]+))?(?:\s+Version:\s*(\S+))?"
    r"(?:\t([\w-]+))?(?:\t(\w+))?"
)
CUSTOM_HEADER_PARSE_SQL = "WITH " + _entries_cte(
    "WHERE suffix(source_file, '.gz')", header=APPLICATION_HEADER,
    groups={"time": 1, "secondary_time": 2, "category": 3, "req_id": 4, "ver": 5, "secondary_req_id": 6, "level": 7},
) + f"\nSELECT {ENTRY_COLUMNS} FROM entries"

USER_ANOMALY_SCORES_SQL = WITH + """,
keys AS (SELECT DISTINCT request_id, user_id FROM sync_exact WHERE request_id IS NOT NULL),
per_user AS (
  SELECT t.user_id, count(*) AS transactions, count(k.user_id) AS failed,
         count(*) FILTER (WHERE t.new_balance < 0) AS overdrafts
  FROM tx_exact t LEFT JOIN keys k ON k.request_id = t.request_id AND k.user_id = t.user_id
  WHERE t.user_id IS NOT NULL GROUP BY 1
),
negative AS (
  SELECT user_id, count(*) FILTER (WHERE subscription_balance < 0 OR payment_balance < 0) AS negative_syncs
  FROM sync_exact GROUP BY 1
),
users AS (
  SELECT coalesce(p.user_id, n.user_id) AS user_id, coalesce(p.transactions, 0) AS transactions,
         coalesce(p.failed, 0) AS failed, coalesce(p.overdrafts, 0) AS overdrafts,
         coalesce(n.negative_syncs, 0) AS negative_syncs,
         CASE WHEN coalesce(p.transactions, 0) > 0 THEN p.failed / p.transactions ELSE 0.0 END AS failure_rate
  FROM per_user p FULL JOIN negative n USING (user_id)
),
stats AS (
  SELECT avg(failed) AS mf, stddev_pop(failed) AS sf, avg(overdrafts) AS mo, stddev_pop(overdrafts) AS so,
         avg(negative_syncs) AS mn, stddev_pop(negative_syncs) AS sn, avg(failure_rate) AS mr, stddev_pop(failure_rate) AS sr
  FROM users
)
SELECT user_id, transactions, failed, overdrafts, negative_syncs, failure_rate,
       CASE WHEN sf > 0 THEN greatest(0.0, (failed - mf) / sf) ELSE 0.0 END
       + CASE WHEN so > 0 THEN greatest(0.0, (overdrafts - mo) / so) ELSE 0.0 END
       + CASE WHEN sn > 0 THEN greatest(0.0, (negative_syncs - mn) / sn) ELSE 0.0 END
       + CASE WHEN sr > 0 THEN greatest(0.0, (failure_rate - mr) / sr) ELSE 0.0 END AS score
FROM users, stats"""

# Error families: the reason line with UUIDs, long hex ids, quoted strings and numbers masked.
_REASON = "regexp_replace(regexp_replace(split_part(message, chr(10), 1), ' \\{$', ''), '^\\s+|\\s+$', '', 'g')"

BALANCE_CHAIN_RECONSTRUCTION_SQL = "WITH RECURSIVE " + PARSED + """,
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY time NULLS LAST, source_file, entry_index) AS r
    FROM tx_exact WHERE user_id IS NOT NULL) WHERE r = 1
),
tx AS (
  SELECT *, coalesce(currency, 'UNKNOWN') AS cur, source_file || '#' || entry_index AS node,
         (time IS NULL, coalesce(time, TIMESTAMP '1970-01-01'), source_file, entry_index) AS k
  FROM firsts
),
candidates AS (
  SELECT c.node, p.node AS parent, row_number() OVER (PARTITION BY c.node ORDER BY p.k DESC) AS r
  FROM tx c JOIN tx p ON p.user_id = c.user_id AND p.cur = c.cur AND p.new_balance = c.old_balance AND p.k < c.k
),
links AS (SELECT tx.node, c.parent FROM tx LEFT JOIN candidates c ON c.node = tx.node AND c.r = 1),
walk(node, step, depth) AS (
  SELECT node, node, 1 FROM links
  UNION ALL
  SELECT w.node, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.node = w.step WHERE l.parent IS NOT NULL
),
ends AS (SELECT node, arg_max(step, depth) AS root, max(depth) AS chain_position FROM walk GROUP BY node)
SELECT t.user_id, t.cur AS currency, t.transaction_id, t.time, p.transaction_id AS previous_transaction_id,
       r.transaction_id AS chain_root_transaction_id, e.chain_position
FROM tx t JOIN links l USING (node) JOIN ends e USING (node)
LEFT JOIN tx p ON p.node = l.parent LEFT JOIN tx r ON r.node = e.root"""

# Query name -> reference SQL, for the queries whose result SQL can state.
IN_ORDER = "time NULLS LAST, source_file, entry_index"
FAILED_KEYS = "SELECT DISTINCT request_id, user_id FROM sync_exact WHERE request_id IS NOT NULL"

AFFECTED_USER_HISTORIES_SQL = WITH + f""",
failed AS ({FAILED_KEYS}),
both_kinds AS (
  SELECT t.user_id, 'transaction' AS kind, source_file, entry_index, time, t.request_id, transaction_id, currency, amount,
         new_balance AS balance, payment_balance, f.user_id IS NOT NULL AS failed
  FROM tx_exact t LEFT JOIN failed f ON t.request_id = f.request_id AND t.user_id = f.user_id
  WHERE t.user_id IN (SELECT user_id FROM sync_exact)
  UNION ALL
  SELECT user_id, 'sync_error', source_file, entry_index, time, request_id, NULL, NULL, NULL, subscription_balance, payment_balance, true
  FROM sync_exact
),
flagged AS (SELECT *, coalesce(balance < 0, false) OR coalesce(payment_balance < 0, false) AS overdraft FROM both_kinds),
numbered AS (
  SELECT *, row_number() OVER w AS seq, count(*) FILTER (WHERE kind = 'sync_error') OVER w AS failures_so_far
  FROM flagged WINDOW w AS (PARTITION BY user_id ORDER BY {IN_ORDER}, kind = 'sync_error')
),
onsets AS (SELECT user_id, min(seq) AS seq FROM numbered WHERE overdraft GROUP BY user_id),
first_times AS (SELECT n.user_id, n.seq, n.time FROM numbered n JOIN onsets USING (user_id, seq))
SELECT n.user_id, n.seq, kind, source_file, entry_index, n.time, request_id, transaction_id, currency, amount, balance, payment_balance,
       failed, overdraft, failures_so_far, o.time AS overdraft_since
FROM numbered n LEFT JOIN first_times o ON n.user_id = o.user_id AND n.seq >= o.seq"""

OVERDRAFT_EPISODES_SQL = WITH + f""",
tx AS (
  SELECT *, coalesce(currency, 'UNKNOWN') AS cur FROM tx_exact WHERE user_id IS NOT NULL AND new_balance IS NOT NULL
),
steps AS (
  SELECT *, new_balance < 0 AND coalesce(lag(new_balance) OVER w, 0) >= 0 AS starts, lead(time) OVER w AS next_time,
         coalesce(lead(new_balance) OVER w, 0) >= 0 AS ends, row_number() OVER w AS n
  FROM tx WINDOW w AS (PARTITION BY user_id, cur ORDER BY {IN_ORDER})
),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id, cur ORDER BY n) AS episode FROM steps),
firsts AS (SELECT * FROM runs WHERE starts),
totals AS (
  SELECT user_id, cur, episode, count(*) AS transactions, min(new_balance) AS lowest_balance, max(next_time) FILTER (WHERE ends) AS end_time
  FROM runs WHERE new_balance < 0 GROUP BY ALL
),
before AS (
  SELECT f.user_id, f.cur, f.episode, count(s.user_id) AS failures_before,
         last(s.time ORDER BY s.time NULLS LAST, s.source_file, s.entry_index) AS last_failure_time
  FROM firsts f LEFT JOIN sync_exact s ON f.user_id = s.user_id
   AND (s.time IS NULL, coalesce(s.time, TIMESTAMP '1970-01-01'), s.source_file, s.entry_index)
     < (f.time IS NULL, coalesce(f.time, TIMESTAMP '1970-01-01'), f.source_file, f.entry_index)
  GROUP BY ALL
)
SELECT user_id, cur AS currency, episode, f.time AS start_time, end_time, transactions, lowest_balance, failures_before, last_failure_time
FROM firsts f JOIN totals USING (user_id, cur, episode) JOIN before USING (user_id, cur, episode)"""

OPEN_BALANCE_MISMATCHES_SQL = WITH + f""",
failed AS ({FAILED_KEYS}),
events AS (
  SELECT user_id, time, source_file, entry_index, 0 AS after, NULL AS subscription_balance, NULL AS payment_balance
  FROM tx_exact t WHERE payment_balance = new_balance AND NOT EXISTS (
    SELECT 1 FROM failed f WHERE f.request_id = t.request_id AND f.user_id = t.user_id)
  UNION ALL
  SELECT user_id, time, source_file, entry_index, 1, subscription_balance, payment_balance FROM sync_exact
),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {IN_ORDER}, after) AS n FROM events),
settled AS (SELECT user_id, max(n) AS n FROM placed WHERE after = 0 GROUP BY user_id),
open AS (SELECT p.* FROM placed p LEFT JOIN settled s USING (user_id) WHERE p.after = 1 AND p.n > coalesce(s.n, 0)),
ends AS (SELECT user_id, min(n) AS lo, max(n) AS hi, count(*) AS failures FROM open GROUP BY user_id)
SELECT e.user_id, failures, a.time AS open_since, z.time AS last_failure_time, z.subscription_balance, z.payment_balance,
       CAST(z.subscription_balance - z.payment_balance AS DECIMAL(21,6)) AS difference
FROM ends e JOIN open a ON a.user_id = e.user_id AND a.n = lo JOIN open z ON z.user_id = e.user_id AND z.n = hi"""

LOSS_PIVOT_SQL = WITH + f""",
failed AS ({FAILED_KEYS}),
known AS (
  SELECT coalesce(strftime(time, '%Y-%m'), 'UNKNOWN') AS month, coalesce(currency, 'UNKNOWN') AS currency,
         coalesce(action, 'UNKNOWN') AS action, user_id, type, amount
  FROM tx_exact JOIN failed USING (request_id, user_id)
)
SELECT month, currency, action, count(*) AS failed, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'DEBIT'), 0) AS DECIMAL(30,6)) AS debit_loss,
       CAST(coalesce(sum(amount) FILTER (WHERE type = 'CREDIT'), 0) AS DECIMAL(30,6)) AS credit_loss
FROM known GROUP BY CUBE (month, currency, action) HAVING count(*) > 0"""

REQUEST_LATENCY_REPORT_SQL = WITH + """,
durations AS (
  SELECT req_id AS request_id, max(CAST(regexp_extract(message, '^: *([0-9.]+) ms', 1) AS DECIMAL(20,6))) AS duration_ms
  FROM entries WHERE category = 'REPORT' AND secondary_req_id = 'Duration' AND req_id IS NOT NULL GROUP BY req_id
),
requests AS (
  SELECT request_id, duration_ms, (SELECT count(*) FROM sync_exact s WHERE s.request_id = d.request_id) AS sync_errors FROM durations d
),
ranked AS (
  SELECT *, CAST(10 * (rank() OVER (ORDER BY duration_ms) - 1) // count(*) OVER () + 1 AS INTEGER) AS decile FROM requests
)
SELECT *, avg(CAST(sync_errors > 0 AS INTEGER)) OVER (PARTITION BY decile) AS failure_rate FROM ranked"""

FAILURE_BURSTS_SQL = WITH + """,
timed AS (
  SELECT user_id, time, time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL 30 MINUTE AS goes_on
  FROM sync_exact WHERE time IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS burst FROM timed
),
bursts AS (
  SELECT user_id, min(time) AS start_time, max(time) AS end_time, count(*) AS failures FROM numbered GROUP BY user_id, burst
)
SELECT b.*, CAST(epoch_us(end_time) - epoch_us(start_time) AS DOUBLE) / 1000000 AS duration_seconds,
       (SELECT count(DISTINCT t.user_id) FROM timed t WHERE t.user_id <> b.user_id
          AND t.time BETWEEN b.start_time - INTERVAL 30 MINUTE AND b.end_time + INTERVAL 30 MINUTE) AS other_users
FROM bursts b"""

STREAM_UNRESOLVED_FAILURES_SQL = "WITH " + ",".join([
    EVENT_ENTRIES,
    _transactions_cte("tx_exact", True, ", event_id"),
    _errors_cte(", event_id"),
    _sync_cte("sync_exact", SYNC_EXACT, ", event_id"),
]) + """,
signs AS (
  SELECT user_id, time, event_id, 1 AS failed FROM sync_exact
  UNION ALL
  SELECT user_id, time, event_id, 0 FROM tx_exact t
  WHERE payment_balance = new_balance AND NOT EXISTS (FROM sync_exact s WHERE s.user_id = t.user_id AND s.request_id = t.request_id)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE failed = 0) OVER (PARTITION BY user_id ORDER BY time, event_id, failed ROWS UNBOUNDED PRECEDING) - (1 - failed) AS outage
  FROM signs
),
outages AS (
  SELECT user_id, min(time) FILTER (WHERE failed = 1) AS start_time, max(time) FILTER (WHERE failed = 0) AS end_time, sum(failed)::BIGINT AS failures
  FROM numbered GROUP BY user_id, outage HAVING sum(failed) > 0
)
SELECT user_id, start_time, start_time + INTERVAL 1 HOUR AS alert_time, end_time, failures FROM outages
WHERE coalesce(end_time, (SELECT max(time) FROM entries)) >= start_time + INTERVAL 1 HOUR"""

REFERENCE_SQL = {
    "stream_unresolved_failures": STREAM_UNRESOLVED_FAILURES_SQL,
    "failure_bursts": FAILURE_BURSTS_SQL,
    "parse_entries": PARSE_ENTRIES_SQL,
    "read_log_folder": READ_LOG_FOLDER_SQL,
    "parse_log_lines": PARSE_LOG_LINES_SQL,
    "entry_count": ENTRY_COUNT_SQL,
    "entries_per_file": ENTRIES_PER_FILE_SQL,
    "sorted_entries": SORTED_ENTRIES_SQL,
    "quarantine_unparsed_entries": QUARANTINE_UNPARSED_ENTRIES_SQL,
    "entry_shapes": ENTRY_SHAPES_SQL,
    "level_counts": LEVEL_COUNTS_SQL,
    "request_summary": REQUEST_SUMMARY_SQL,
    "extract_transactions": EXTRACT_TRANSACTIONS_SQL,
    "extract_transactions_exact": EXTRACT_TRANSACTIONS_EXACT_SQL,
    "extract_errors": EXTRACT_ERRORS_SQL,
    "extract_sync_errors": EXTRACT_SYNC_ERRORS_SQL,
    "extract_sync_errors_exact": EXTRACT_SYNC_ERRORS_EXACT_SQL,
    "duplicate_transactions": DUPLICATE_TRANSACTIONS_SQL,
    "validate_transactions": VALIDATE_TRANSACTIONS_SQL,
    "balance_sync_report": BALANCE_SYNC_REPORT_SQL,
    "balance_sync_report_exact": BALANCE_SYNC_REPORT_EXACT_SQL,
    "errors_over_time": ERRORS_OVER_TIME_SQL,
    "sync_errors_over_time": SYNC_ERRORS_OVER_TIME_SQL,
    "top_error_reasons": TOP_ERROR_REASONS_SQL,
    "top_error_reasons_exact": TOP_ERROR_REASONS_EXACT_SQL,
    "loss_by_currency": LOSS_BY_CURRENCY_SQL,
    "loss_by_currency_exact": LOSS_BY_CURRENCY_EXACT_SQL,
    "overdraft_events": OVERDRAFT_EVENTS_SQL,
    "overdraft_timeline": OVERDRAFT_TIMELINE_SQL,
    "failed_transactions": FAILED_TRANSACTIONS_SQL,
    "affected_user_histories": AFFECTED_USER_HISTORIES_SQL,
    "overdraft_episodes": OVERDRAFT_EPISODES_SQL,
    "open_balance_mismatches": OPEN_BALANCE_MISMATCHES_SQL,
    "loss_pivot": LOSS_PIVOT_SQL,
    "request_latency_report": REQUEST_LATENCY_REPORT_SQL,
    "errors_by_reason": ERRORS_BY_REASON_SQL,
    "payment_trends": PAYMENT_TRENDS_SQL,
    "transaction_sync_links": TRANSACTION_SYNC_LINKS_SQL,
    "error_transaction_fanout": ERROR_TRANSACTION_FANOUT_SQL,
    "user_transaction_totals": USER_TRANSACTION_TOTALS_SQL,
    "monthly_loss_by_currency": MONTHLY_LOSS_BY_CURRENCY_SQL,
    "balance_continuity_breaks": BALANCE_CONTINUITY_BREAKS_SQL,
    "users_in_overdraft": USERS_IN_OVERDRAFT_SQL,
    "affected_users_per_month": AFFECTED_USERS_PER_MONTH_SQL,
    "error_spikes": ERROR_SPIKES_SQL,
    "top_users_by_loss": TOP_USERS_BY_LOSS_SQL,
    "report_chart_data": REPORT_CHART_DATA_SQL,
    "write_parsed_tables": WRITE_PARSED_TABLES_SQL,
    "run_reports": RUN_REPORTS_SQL,
    "export_log_folder_round_trip": EXPORT_LOG_FOLDER_ROUND_TRIP_SQL,
    "incremental_file_ingest": INCREMENTAL_FILE_INGEST_SQL,
    "approx_top_error_reasons": APPROX_TOP_ERROR_REASONS_SQL,
    "custom_header_parse": CUSTOM_HEADER_PARSE_SQL,
    "user_anomaly_scores": USER_ANOMALY_SCORES_SQL,
    "balance_chain_reconstruction": BALANCE_CHAIN_RECONSTRUCTION_SQL,
    "ingest_log_events": INGEST_LOG_EVENTS_SQL,
    "stream_errors_over_time": STREAM_ERRORS_OVER_TIME_SQL,
    "stream_late_events": STREAM_LATE_EVENTS_SQL,
    "stream_sync_error_windows": STREAM_SYNC_ERROR_WINDOWS_SQL,
    "stream_balance_sync": STREAM_BALANCE_SYNC_SQL,
    "stream_transaction_upsert": STREAM_TRANSACTION_UPSERT_SQL,
}
