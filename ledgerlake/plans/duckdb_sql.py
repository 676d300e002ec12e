"""The same results stated as DuckDB SQL over the input tables (registered as views
under their table names, session time zone UTC). Used by the tests to check the Spark
jobs against an independent formulation.

Each constant is named for what it computes and is a complete statement; shared steps
are composed from the CTE fragments below.
"""

from __future__ import annotations

_INT_TYPES = "('UBIGINT', 'BIGINT')"
_MAX_LONG = "9223372036854775807"
_TIME_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _sent(field: str) -> str:
    return f"CASE WHEN is_obj THEN json_type(payload, '$.{field}') END AS {field}__t"


def _text(field: str) -> str:
    return f"CASE WHEN is_obj THEN json_extract_string(payload, '$.{field}') END AS {field}__s"


def _int_ok(field: str) -> str:
    return (
        f"({field}__t IS NULL OR {field}__t = 'NULL' OR ({field}__t IN {_INT_TYPES} "
        f"AND TRY_CAST({field}__s AS HUGEINT) <= {_MAX_LONG}))"
    )


def _str_ok(field: str) -> str:
    return f"({field}__t IS NULL OR {field}__t = 'NULL' OR {field}__t = 'VARCHAR')"


def _present(field: str) -> str:
    return f"({field}__t IS NOT NULL AND {field}__t <> 'NULL')"


_EVENT_FIELDS = ["event_time", "user_id", "session_id", "event_type", "channel", "premium_amount"]

# Every events-topic message with its typed fields, fingerprint and reject reason.
DECODED_EVENTS_CTE = f"""
msgs AS (
    SELECT log_partition, log_offset, log_time, payload,
           coalesce(json_valid(payload), false) AS ok_json
    FROM event_log WHERE topic = 'user_events'
),
objs AS (
    SELECT *, coalesce(CASE WHEN ok_json THEN json_type(payload) = 'OBJECT' END, false) AS is_obj FROM msgs
),
probed AS (
    SELECT *, {", ".join(_sent(f) for f in _EVENT_FIELDS)}, {", ".join(_text(f) for f in _EVENT_FIELDS)}
    FROM objs
),
checked AS (
    SELECT *,
        ({_present("event_time")} AND event_time__t = 'VARCHAR'
            AND regexp_full_match(event_time__s, {_TIME_PATTERN})
            AND try_strptime(event_time__s, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS time_ok,
        ({_int_ok("user_id")} AND {_str_ok("session_id")} AND {_str_ok("event_type")}
            AND {_str_ok("channel")} AND {_int_ok("premium_amount")}) AS types_ok
    FROM probed
),
decoded AS (
    SELECT log_partition, log_offset, log_time, payload,
        CASE WHEN NOT is_obj THEN 'not_object' WHEN NOT time_ok THEN 'bad_time'
             WHEN NOT types_ok THEN 'bad_type' END AS reason,
        CAST(try_strptime(event_time__s, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_time,
        CASE WHEN {_present("user_id")} THEN CAST(user_id__s AS BIGINT) END AS user_id,
        CASE WHEN {_present("session_id")} THEN session_id__s END AS session_id,
        CASE WHEN {_present("event_type")} THEN event_type__s END AS event_type,
        CASE WHEN {_present("channel")} THEN channel__s END AS channel,
        CASE WHEN {_present("premium_amount")} THEN CAST(premium_amount__s AS BIGINT) END AS premium_amount,
        event_time__s AS time_text
    FROM checked WHERE is_obj AND time_ok AND types_ok
    UNION ALL
    SELECT log_partition, log_offset, log_time, payload,
        CASE WHEN NOT is_obj THEN 'not_object' WHEN NOT time_ok THEN 'bad_time' ELSE 'bad_type' END,
        NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM checked WHERE NOT (is_obj AND time_ok AND types_ok)
),
parsed AS (
    SELECT event_time, user_id, session_id, event_type, channel, premium_amount,
        sha1(concat_ws('|', time_text, CAST(user_id AS VARCHAR), session_id, event_type)) AS event_hash,
        log_partition, log_offset, log_time
    FROM decoded WHERE reason IS NULL
)"""

RAW_ROWS_CTE = DECODED_EVENTS_CTE + """,
raw AS (
    SELECT p.event_time, p.user_id, coalesce(p.session_id, '') AS session_id,
        coalesce(p.event_type, '') AS event_type, coalesce(p.channel, '') AS channel,
        coalesce(p.premium_amount, 0) AS premium_amount, coalesce(u.city, '') AS city,
        coalesce(u.device_type, '') AS device_type,
        coalesce(u.signup_date, DATE '1970-01-01') AS signup_date, p.event_hash,
        p.log_time, p.log_partition, p.log_offset
    FROM parsed p LEFT JOIN users u ON p.user_id = u.user_id
),
latest AS (
    SELECT * FROM raw
    QUALIFY row_number() OVER (PARTITION BY event_time, event_hash
        ORDER BY log_time DESC, log_partition DESC, log_offset DESC) = 1
),
purchases AS (SELECT * FROM latest WHERE event_type = 'purchase')"""

VALID_EVENTS_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT event_time, user_id, session_id, event_type, channel, premium_amount, event_hash,
       log_partition, log_offset, log_time FROM parsed"""

REJECTED_EVENTS_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT log_partition, log_offset, log_time, payload, reason FROM decoded WHERE reason IS NOT NULL"""

ENRICHED_EVENTS_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT p.log_partition, p.log_offset, p.event_time, p.user_id, p.session_id, p.event_type, p.channel,
       p.premium_amount, u.city, u.device_type, u.signup_date, p.event_hash
FROM parsed p LEFT JOIN users u ON p.user_id = u.user_id"""

_LATEST_COLUMNS = """event_time, user_id, session_id, event_type, channel, premium_amount, city,
       device_type, signup_date, event_hash, log_time AS version_time"""

LATEST_EVENTS_SQL = "WITH " + RAW_ROWS_CTE + f"\nSELECT {_LATEST_COLUMNS} FROM latest"

LATEST_PURCHASES_SQL = "WITH " + RAW_ROWS_CTE + f"\nSELECT {_LATEST_COLUMNS} FROM purchases"


def _rollup(source: str, unit: str) -> str:
    return "WITH " + RAW_ROWS_CTE + f"""
SELECT date_trunc('{unit}', event_time) AS window_start, channel, city,
       count(*) AS purchase_count, CAST(sum(premium_amount) AS BIGINT) AS total_premium,
       sum(premium_amount) / count(*) AS avg_premium
FROM {source} GROUP BY ALL"""


HOURLY_REVENUE_ALL_MESSAGES_SQL = _rollup("(SELECT * FROM raw WHERE event_type = 'purchase')", "hour")
HOURLY_REVENUE_LATEST_SQL = _rollup("purchases", "hour")
DAILY_REVENUE_LATEST_SQL = _rollup("purchases", "day")



def _replayed_rollup(unit: str) -> str:
    """What the streaming rollup keeps when each trigger takes one ``unit`` of arrivals: a
    purchase is dropped if its window ended an hour before the newest one of two triggers ago."""
    return "WITH " + RAW_ROWS_CTE + f""",
arrived AS (SELECT *, date_trunc('{unit}', log_time) AS segment FROM raw WHERE event_type = 'purchase'),
segments AS (
    SELECT m.segment, max(a.event_time) AS newest
    FROM (SELECT DISTINCT date_trunc('{unit}', log_time) AS segment FROM event_log WHERE topic = 'user_events') m
    LEFT JOIN arrived a ON a.segment = m.segment GROUP BY m.segment
),
cutoffs AS (
    SELECT segment, max(newest) OVER (ORDER BY segment ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
        - INTERVAL 1 HOUR AS cutoff
    FROM segments
)
SELECT date_trunc('hour', event_time) AS window_start, channel, city,
       count(*) AS purchase_count, CAST(sum(premium_amount) AS BIGINT) AS total_premium,
       sum(premium_amount) / count(*) AS avg_premium
FROM arrived JOIN cutoffs USING (segment)
WHERE cutoff IS NULL OR date_trunc('hour', event_time) + INTERVAL 1 HOUR > cutoff GROUP BY ALL"""


ROLLUP_REPLAYED_BY_DAY_SQL = _replayed_rollup("day")
ROLLUP_REPLAYED_BY_MONTH_SQL = _replayed_rollup("month")

HOURLY_INGEST_VOLUME_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT date_trunc('hour', log_time) AS hour, log_partition, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND event_type = 'purchase') AS purchases
FROM decoded GROUP BY ALL"""

SESSION_STATS_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT user_id, session_id, count(*) AS events, min(event_time) AS first_event,
       max(event_time) AS last_event,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(premium_amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_premium
FROM latest GROUP BY user_id, session_id"""

UNKNOWN_USER_ACTIVITY_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT CAST(event_time AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(premium_amount) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS purchase_premium
FROM latest l WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = l.user_id)
GROUP BY ALL"""

TOP_USERS_BY_PREMIUM_SQL = "WITH " + RAW_ROWS_CTE + """,
per_user AS (
    SELECT user_id, count(*) AS purchases, CAST(sum(premium_amount) AS BIGINT) AS total_premium
    FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY total_premium DESC, user_id) AS INTEGER) AS rank,
       user_id, purchases, total_premium
FROM per_user ORDER BY total_premium DESC, user_id LIMIT 100"""

DUPLICATE_MESSAGES_SQL = "WITH " + DECODED_EVENTS_CTE + """,
per_event AS (
    SELECT event_time, event_hash, count(*) AS copies,
           count(DISTINCT coalesce(CAST(premium_amount AS VARCHAR), 'null')) > 1 AS corrected
    FROM parsed GROUP BY event_time, event_hash
)
SELECT CAST(event_time AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS messages, count(*) AS events,
       CAST(sum(copies) AS BIGINT) - count(*) AS extra_copies, count(*) FILTER (WHERE corrected) AS corrected
FROM per_event GROUP BY ALL"""

LATENESS_PROFILE_SQL = "WITH " + DECODED_EVENTS_CTE + """,
d AS (SELECT event_type, epoch_us(log_time) - epoch_us(event_time) AS us FROM parsed)
SELECT event_type,
       CASE WHEN us < 0 THEN 'early' WHEN us < 60000000 THEN 'under_1m' WHEN us < 3600000000 THEN 'under_1h'
            WHEN us < 86400000000 THEN 'under_1d' ELSE 'over_1d' END AS bucket,
       count(*) AS messages, CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL"""

SIGNUP_COHORTS_SQL = "WITH " + RAW_ROWS_CTE + """,
buys AS (
    SELECT p.user_id, p.event_time, p.premium_amount,
           year(u.signup_date) * 100 + month(u.signup_date) AS cohort_month
    FROM purchases p JOIN users u ON p.user_id = u.user_id
),
sizes AS (SELECT year(signup_date) * 100 + month(signup_date) AS cohort_month, count(*) AS cohort_size
          FROM users GROUP BY 1)
SELECT b.cohort_month, year(b.event_time) * 100 + month(b.event_time) AS purchase_month, s.cohort_size,
       count(DISTINCT b.user_id) AS buyers, count(*) AS purchases,
       CAST(sum(b.premium_amount) AS BIGINT) AS total_premium
FROM buys b JOIN sizes s USING (cohort_month) GROUP BY ALL"""

SESSION_FUNNEL_SQL = "WITH " + RAW_ROWS_CTE + """,
firsts AS (
    SELECT user_id, session_id, arg_min(event_time, (event_time, event_hash)) AS first_time,
           arg_min(channel, (event_time, event_hash)) AS channel,
           bool_or(event_type = 'quote_view') AS quoted, bool_or(event_type = 'click') AS clicked,
           bool_or(event_type = 'purchase') AS purchased
    FROM latest GROUP BY user_id, session_id
)
SELECT CAST(first_time AS DATE) AS day, channel, count(*) AS sessions,
       count(*) FILTER (WHERE quoted) AS quoted, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE purchased) AS purchased,
       count(*) FILTER (WHERE purchased) / count(*) AS purchase_rate
FROM firsts GROUP BY ALL"""

PAYMENT_STATUS_SUMMARY_SQL = """
SELECT product_type, payment_method, payment_status, count(*) AS payments,
       CAST(sum(final_amount) AS BIGINT) AS total_final, avg(installments_count) AS avg_installments
FROM financial_order GROUP BY ALL"""

REPEATED_PAYMENTS_SQL = """
SELECT order_id, product_type, count(*) AS payments,
       list(financial_id ORDER BY financial_id) AS financial_ids,
       list(payment_status ORDER BY financial_id) AS statuses,
       count(*) FILTER (WHERE payment_status = 'paid') AS paid_count,
       CAST(sum(final_amount) AS BIGINT) AS total_final
FROM financial_order GROUP BY order_id, product_type HAVING count(*) >= 2"""

_PRODUCT_ORDERS = """(
    SELECT 'third' AS product_type, order_id, insurer FROM third_order
    UNION ALL SELECT 'body', order_id, insurer FROM body_order
    UNION ALL SELECT 'medical', order_id, insurer FROM medical_order
    UNION ALL SELECT 'fire', order_id, insurer FROM fire_order
)"""

ORDER_PRODUCT_LOOKUP_SQL = f"""
SELECT f.financial_id, f.order_id, f.product_type, o.order_id IS NOT NULL AS matched,
       coalesce(o.insurer, '') AS insurer
FROM financial_order f LEFT JOIN {_PRODUCT_ORDERS} o
  ON o.product_type = f.product_type AND o.order_id = f.order_id"""

PAYMENT_RULE_VIOLATIONS_SQL = f"""
WITH f AS (
    SELECT f.*, o.order_id IS NOT NULL AS has_order
    FROM financial_order f LEFT JOIN {_PRODUCT_ORDERS} o
      ON o.product_type = f.product_type AND o.order_id = f.order_id
)
SELECT financial_id, 'final' AS rule FROM f WHERE final_amount <> premium_amount + tax_amount - discount_amount
UNION ALL SELECT financial_id, 'tax' FROM f WHERE tax_amount <> premium_amount * 9 // 100
UNION ALL SELECT financial_id, 'discount' FROM f WHERE discount_amount < 0 OR discount_amount * 100 > premium_amount * 15
UNION ALL SELECT financial_id, 'installments' FROM f
    WHERE (payment_method = 'installments' AND installments_count NOT IN (3, 6, 12))
       OR (payment_method <> 'installments' AND installments_count <> 1)
UNION ALL SELECT financial_id, 'status' FROM f WHERE payment_status NOT IN ('paid', 'pending', 'failed')
UNION ALL SELECT financial_id, 'product' FROM f WHERE product_type NOT IN ('third', 'body', 'medical', 'fire')
UNION ALL SELECT financial_id, 'no_order' FROM f WHERE NOT has_order"""

_LOGS = "(SELECT * FROM event_log UNION ALL SELECT * FROM change_log)"

CONSUMER_LAG_BY_PARTITION_SQL = f"""
WITH ends AS (SELECT topic, log_partition, max(log_offset) + 1 AS end_offset FROM {_LOGS} GROUP BY ALL),
groups AS (SELECT DISTINCT group_name, topic FROM committed_offsets),
newest AS (
    SELECT group_name, topic, log_partition, committed_offset FROM committed_offsets
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, log_partition
        ORDER BY commit_time DESC, committed_offset DESC) = 1
)
SELECT g.group_name, g.topic, e.log_partition, e.end_offset, n.committed_offset,
       e.end_offset - greatest(coalesce(n.committed_offset, 0), 0) AS lag
FROM groups g JOIN ends e ON e.topic = g.topic
LEFT JOIN newest n ON n.group_name = g.group_name AND n.topic = g.topic AND n.log_partition = e.log_partition"""

CONSUMER_LAG_SQL = f"""
WITH per AS ({CONSUMER_LAG_BY_PARTITION_SQL}),
groups AS (SELECT DISTINCT group_name, topic FROM committed_offsets)
SELECT g.group_name, g.topic, CAST(coalesce(sum(p.lag), 0) AS BIGINT) AS lag,
       CAST(coalesce(sum(p.end_offset), 0) AS BIGINT) AS total_end, 'pass' AS status
FROM groups g LEFT JOIN per p ON p.group_name = g.group_name AND p.topic = g.topic
GROUP BY g.group_name, g.topic"""

RECENT_EVENT_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY log_time DESC, log_partition, log_offset DESC) AS INTEGER) AS rank,
       log_partition, log_offset, log_time, payload
FROM event_log WHERE topic = 'user_events'
ORDER BY log_time DESC, log_partition, log_offset DESC LIMIT 20"""

EVENT_OFFSETS_AT_OCTOBER_SQL = """
SELECT log_partition,
       coalesce(min(log_offset) FILTER (WHERE log_time >= TIMESTAMPTZ '2025-10-01 00:00:00+00'),
                max(log_offset) + 1) AS log_offset,
       min(log_offset) FILTER (WHERE log_time >= TIMESTAMPTZ '2025-10-01 00:00:00+00') IS NULL AS past_end
FROM event_log WHERE topic = 'user_events' GROUP BY log_partition"""


# --- Change topics, mirrors and the wide purchase table -------------------------------

_INT32 = "BETWEEN -2147483648 AND 2147483647"


def _change_kind_ok(col: str, kind: str) -> str:
    t, s = f"{col}__t", f"{col}__s"
    if kind in ("int", "epoch_ms"):
        return f"({t} IN {_INT_TYPES} AND TRY_CAST({s} AS HUGEINT) <= {_MAX_LONG})"
    if kind == "int32":
        return f"({t} IN {_INT_TYPES} AND TRY_CAST({s} AS HUGEINT) {_INT32})"
    return f"({t} = 'VARCHAR')"


def _change_value(col: str, kind: str) -> str:
    s = f"{col}__s"
    if kind == "int":
        return f"CAST({s} AS BIGINT)"
    if kind == "int32":
        return f"CAST({s} AS INTEGER)"
    if kind == "epoch_ms":
        return f"CAST(date_trunc('second', epoch_ms(CAST({s} AS BIGINT))) AS TIMESTAMP)"
    return s


def decoded_changes_cte(table: str) -> str:
    """CTEs ``<table>_decoded`` (every message of the table's topic with ``reason``) and
    ``<table>_latest`` (newest accepted version per key, with ``version_time``)."""
    from ledgerlake.schemas import FINANCIAL_KEY, change_topic, table_columns

    cols = table_columns(table)
    key = FINANCIAL_KEY if table == "financial_order" else ["order_id"]
    probes = ", ".join(
        f"CASE WHEN is_obj THEN json_type(payload, '$.{c}') END AS {c}__t, "
        f"CASE WHEN is_obj THEN json_extract_string(payload, '$.{c}') END AS {c}__s"
        for c in cols
    )
    missing = " OR ".join(f"({c}__t IS NULL OR {c}__t = 'NULL')" for c in cols)
    bad = " OR ".join(f"NOT {_change_kind_ok(c, k)}" for c, k in cols.items())
    values = ", ".join(f"{_change_value(c, k)} AS {c}" for c, k in cols.items())
    nulls = ", ".join(f"NULL AS {c}" for c in cols)
    return f"""
{table}_probed AS (
    SELECT topic, log_partition, log_offset, log_time, payload, is_obj, {probes}
    FROM (SELECT *, coalesce(CASE WHEN coalesce(json_valid(payload), false) THEN json_type(payload) = 'OBJECT' END, false) AS is_obj
          FROM change_log WHERE topic = '{change_topic(table)}')
),
{table}_checked AS (
    SELECT *, CASE WHEN NOT is_obj THEN 'not_object' WHEN {missing} THEN 'missing_field'
                   WHEN {bad} THEN 'bad_type' END AS reason
    FROM {table}_probed
),
{table}_decoded AS (
    SELECT topic, log_partition, log_offset, log_time, payload, reason, {values}
    FROM {table}_checked WHERE reason IS NULL
    UNION ALL
    SELECT topic, log_partition, log_offset, log_time, payload, reason, {nulls}
    FROM {table}_checked WHERE reason IS NOT NULL
),
{table}_latest AS (
    SELECT {", ".join(cols)}, log_time AS version_time FROM {table}_decoded WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY {", ".join(key)}
        ORDER BY log_time DESC, log_offset DESC, log_partition DESC) = 1
)"""


_TABLES = ["financial_order", "third_order", "body_order", "medical_order", "fire_order"]
_PRODUCTS = ["third", "body", "medical", "fire"]
ALL_CHANGES_CTE = ",".join(decoded_changes_cte(t) for t in _TABLES)

CHANGE_REJECTS_SQL = "WITH " + ALL_CHANGES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT topic, log_partition, log_offset, payload, reason FROM {t}_decoded WHERE reason IS NOT NULL"
    for t in _TABLES
)

PAYMENT_MIRROR_SQL = "WITH " + decoded_changes_cte("financial_order") + "\nSELECT * FROM financial_order_latest"

PRODUCT_MIRRORS_SQL = "WITH " + ",".join(decoded_changes_cte(f"{p}_order") for p in _PRODUCTS) + "\n" + (
    "\nUNION ALL\n".join(
        f"SELECT '{p}' AS product_type, order_id, user_id, session_id, event_time, insurer, created_at, version_time "
        f"FROM {p}_order_latest"
        for p in _PRODUCTS
    )
)


def _wide_cte() -> str:
    from ledgerlake.schemas import PRODUCT_ATTRIBUTES, prefixed_attributes

    product_rows = "\nUNION ALL\n".join(
        "SELECT '{p}' AS product_type, order_id, insurer, {cols} FROM {p}_order_latest".format(
            p=p,
            cols=", ".join(
                (f"{a} AS {p}_{a}" if prod == p else f"NULL AS {prod}_{a}")
                for prod, a, _ in prefixed_attributes()
            ),
        )
        for p in _PRODUCTS
    )
    defaults = {"string": "''", "int": "0", "int32": "0"}
    fills = ", ".join(
        f"coalesce(o.{c}, {defaults[PRODUCT_ATTRIBUTES[prod][a]]}) AS {c}" for prod, a, c in prefixed_attributes()
    )
    return RAW_ROWS_CTE + "," + ALL_CHANGES_CTE + f""",
pay AS (SELECT * FROM financial_order_latest WHERE user_id IS NOT NULL AND session_id IS NOT NULL),
same_time AS (
    SELECT * FROM pay QUALIFY row_number() OVER (PARTITION BY user_id, session_id, event_time ORDER BY financial_id DESC) = 1
),
any_time AS (
    SELECT * FROM pay QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY financial_id DESC) = 1
),
chosen AS (
    SELECT p.*, coalesce(s.financial_id, a.financial_id) AS fid
    FROM purchases p JOIN any_time a ON a.user_id = p.user_id AND a.session_id = p.session_id
    LEFT JOIN same_time s ON s.user_id = p.user_id AND s.session_id = p.session_id AND s.event_time = p.event_time
),
products AS ({product_rows}),
wide AS (
    SELECT c.event_time, c.user_id, c.session_id, c.channel, c.premium_amount, c.event_hash, c.city,
           c.device_type, c.signup_date, f.order_id, f.product_type, f.financial_id, f.discount_amount,
           f.tax_amount, f.final_amount, f.payment_method, f.payment_status, f.installments_count,
           coalesce(o.insurer, '') AS insurer, {fills}, f.premium_amount AS payment_premium
    FROM chosen c JOIN pay f ON f.financial_id = c.fid
    LEFT JOIN products o ON o.product_type = f.product_type AND o.order_id = f.order_id
)"""


WIDE_CTE = _wide_cte()

PURCHASE_PAYMENT_MATCH_SQL = "WITH " + WIDE_CTE + """
SELECT event_time, event_hash, user_id, session_id, financial_id, order_id, product_type FROM wide"""

WIDE_PURCHASES_SQL = "WITH " + WIDE_CTE + "\nSELECT * EXCLUDE (payment_premium) FROM wide"

PREMIUM_MISMATCHES_SQL = "WITH " + WIDE_CTE + """
SELECT event_time, event_hash, financial_id, premium_amount AS event_premium, payment_premium,
       premium_amount - payment_premium AS diff
FROM wide WHERE premium_amount IS DISTINCT FROM payment_premium"""

PREMIUM_LAYERS_SQL = "WITH " + WIDE_CTE + """,
layers AS (
    SELECT 'source' AS layer, CAST(coalesce(sum(premium_amount), 0) AS BIGINT) AS total_premium, count(*) AS row_count FROM financial_order
    UNION ALL SELECT 'mirror', CAST(coalesce(sum(premium_amount), 0) AS BIGINT), count(*) FROM financial_order_latest
    UNION ALL SELECT 'raw', CAST(coalesce(sum(premium_amount), 0) AS BIGINT), count(*) FROM purchases
    UNION ALL SELECT 'denorm', CAST(coalesce(sum(premium_amount), 0) AS BIGINT), count(*) FROM wide
)
SELECT layer, total_premium, row_count,
       total_premium - max(total_premium) FILTER (WHERE layer = 'source') OVER () AS diff,
       CASE WHEN total_premium - max(total_premium) FILTER (WHERE layer = 'source') OVER () = 0
            THEN 'pass' ELSE 'fail' END AS status
FROM layers"""

PRODUCT_REVENUE_MONTHLY_SQL = "WITH " + WIDE_CTE + """
SELECT year(event_time) * 100 + month(event_time) AS month, product_type, insurer, count(*) AS policies,
       CAST(sum(premium_amount) AS BIGINT) AS total_premium, CAST(sum(discount_amount) AS BIGINT) AS total_discount,
       CAST(sum(tax_amount) AS BIGINT) AS total_tax, CAST(sum(final_amount) AS BIGINT) AS total_final,
       CAST(coalesce(sum(final_amount) FILTER (WHERE payment_status = 'paid'), 0) AS BIGINT) AS paid_final
FROM wide GROUP BY ALL"""

USER_PURCHASE_SUMMARY_SQL = "WITH " + WIDE_CTE + """
SELECT user_id, min(event_time) AS first_purchase, max(event_time) AS last_purchase, count(*) AS purchases,
       CAST(sum(premium_amount) AS BIGINT) AS total_premium, CAST(sum(final_amount) AS BIGINT) AS total_final,
       count(DISTINCT product_type) AS products
FROM wide GROUP BY user_id"""

INSURER_SHARE_SQL = "WITH " + WIDE_CTE + """,
per AS (
    SELECT year(event_time) * 100 + month(event_time) AS month, product_type, insurer, count(*) AS policies,
           sum(premium_amount) AS premium
    FROM wide GROUP BY ALL
)
SELECT month, product_type, insurer, policies,
       policies / sum(policies) OVER (PARTITION BY month, product_type) AS share,
       CASE WHEN sum(premium) OVER (PARTITION BY month, product_type) <> 0
            THEN premium / sum(premium) OVER (PARTITION BY month, product_type) END AS premium_share
FROM per"""

PURCHASE_PAYMENT_GAPS_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT 'purchase_without_payment' AS kind, user_id, session_id, event_time, event_hash, CAST(NULL AS BIGINT) AS financial_id
FROM purchases p WHERE NOT EXISTS (
    SELECT 1 FROM financial_order f WHERE f.user_id = p.user_id AND f.session_id = p.session_id)
UNION ALL
SELECT 'payment_without_purchase', user_id, session_id, CAST(event_time AS TIMESTAMP), CAST(NULL AS VARCHAR), financial_id
FROM financial_order f WHERE NOT EXISTS (
    SELECT 1 FROM purchases p WHERE p.user_id = f.user_id AND p.session_id = f.session_id
      AND p.event_time = CAST(f.event_time AS TIMESTAMP))"""

DAILY_PREMIUM_LAYERS_SQL = "WITH " + WIDE_CTE + """,
layers AS (
    SELECT CAST(event_time AS DATE) AS day, 'source' AS layer, CAST(sum(premium_amount) AS BIGINT) AS total_premium,
           count(*) AS row_count FROM financial_order GROUP BY 1
    UNION ALL SELECT CAST(event_time AS DATE), 'mirror', CAST(sum(premium_amount) AS BIGINT), count(*)
           FROM financial_order_latest GROUP BY 1
    UNION ALL SELECT CAST(event_time AS DATE), 'raw', CAST(sum(premium_amount) AS BIGINT), count(*) FROM purchases GROUP BY 1
    UNION ALL SELECT CAST(event_time AS DATE), 'denorm', CAST(sum(premium_amount) AS BIGINT), count(*) FROM wide GROUP BY 1
)
SELECT day, layer, total_premium, row_count,
       total_premium - coalesce(max(total_premium) FILTER (WHERE layer = 'source') OVER (PARTITION BY day), 0) AS diff,
       CASE WHEN total_premium - coalesce(max(total_premium) FILTER (WHERE layer = 'source') OVER (PARTITION BY day), 0) = 0
            THEN 'pass' ELSE 'fail' END AS status
FROM layers"""

# --- Data-quality checks --------------------------------------------------------------

LAYER_EQUALITY_SQL = "WITH " + WIDE_CTE + """,
pairs AS (
    SELECT 'premium_reconciliation_mysql_ch_financial' AS check_name, 'critical' AS severity,
           (SELECT coalesce(sum(premium_amount), 0) FROM financial_order) AS a,
           (SELECT coalesce(sum(premium_amount), 0) FROM financial_order_latest) AS b
    UNION ALL SELECT 'premium_reconciliation_raw_vs_denorm', 'critical',
           (SELECT coalesce(sum(premium_amount), 0) FROM purchases), (SELECT coalesce(sum(premium_amount), 0) FROM wide)
    UNION ALL SELECT 'purchase_count_raw_vs_denorm', 'warning', (SELECT count(*) FROM purchases), (SELECT count(*) FROM wide)
    UNION ALL SELECT 'mysql_vs_ch_financial_count', 'warning',
           (SELECT count(*) FROM financial_order), (SELECT count(*) FROM financial_order_latest)
)
SELECT check_name, severity, CAST(a AS BIGINT) AS value_a, CAST(b AS BIGINT) AS value_b,
       CAST(abs(a - b) AS DOUBLE) AS value, CASE WHEN abs(a - b) <= 0 THEN 'pass' ELSE 'fail' END AS status
FROM pairs"""

VOLUME_BOUNDS_SQL = "WITH " + WIDE_CTE + """,
vals AS (
    SELECT 'raw_user_events_count_reasonable' AS check_name, CAST((SELECT count(*) FROM latest) AS DOUBLE) AS value,
           15000.0 AS min_bound, 30000.0 AS max_bound
    UNION ALL SELECT 'denorm_count_reasonable', CAST((SELECT count(*) FROM wide) AS DOUBLE), 4000.0, 6000.0
)
SELECT check_name, value, min_bound, max_bound,
       CASE WHEN value BETWEEN min_bound AND max_bound THEN 'pass' ELSE 'fail' END AS status
FROM vals"""

POSITIVE_MEASURES_SQL = "WITH " + RAW_ROWS_CTE + """,
vals AS (
    SELECT 'raw_purchase_premium' AS check_name, CAST(coalesce((SELECT sum(premium_amount) FROM purchases), 0) AS DOUBLE) AS value
    UNION ALL SELECT 'source_payment_premium', CAST(coalesce((SELECT sum(premium_amount) FROM financial_order), 0) AS DOUBLE)
    UNION ALL SELECT 'source_payment_count', CAST((SELECT count(*) FROM financial_order) AS DOUBLE)
)
SELECT check_name, value, CASE WHEN value > 0 THEN 'pass' ELSE 'fail' END AS status FROM vals"""

EVENT_TOPIC_SIZE_SQL = """
WITH ends AS (SELECT log_partition, max(log_offset) + 1 AS e FROM event_log WHERE topic = 'user_events' GROUP BY 1)
SELECT 'kafka_user_events_topic_size' AS check_name, 'user_events' AS topic, CAST(count(*) AS INTEGER) AS partitions,
       CAST(coalesce(sum(e), 0) AS BIGINT) AS value, CASE WHEN count(*) > 0 THEN 'pass' ELSE 'warn' END AS status
FROM ends"""

EVENT_MESSAGE_SHAPE_SQL = """
WITH m AS (
    SELECT payload, coalesce(json_valid(payload), false) AS ok FROM event_log WHERE topic = 'user_events'
),
k AS (
    SELECT coalesce(CASE WHEN ok THEN json_type(payload) = 'OBJECT' END, false) AS is_obj,
           CASE WHEN ok AND json_type(payload) = 'OBJECT' THEN json_keys(payload) END AS keys
    FROM m
),
b AS (
    SELECT NOT is_obj
        OR NOT list_has_all(keys, ['event_time', 'user_id', 'session_id', 'event_type', 'channel', 'premium_amount'])
        OR len(list_filter(keys, lambda x: NOT list_contains(['event_time', 'user_id', 'session_id', 'event_type',
                                                         'channel', 'premium_amount'], x))) > 0 AS bad
    FROM k
)
SELECT 'kafka_user_events_payload_shape' AS check_name, count(*) AS checked, count(*) FILTER (WHERE bad) AS value,
       CASE WHEN count(*) = 0 THEN 'warn' WHEN count(*) FILTER (WHERE bad) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM b"""


def _capture_gaps_part(table: str, key: str) -> str:
    from ledgerlake.schemas import table_columns

    cols = table_columns(table)
    src_cols = ", ".join(
        (f"CAST(date_trunc('second', CAST({c} AS TIMESTAMP)) AS TIMESTAMP) AS {c}" if k == "epoch_ms" else c)
        for c, k in cols.items()
    )
    differs = " OR ".join(f"m.{c} IS DISTINCT FROM s.{c}" for c in cols)
    return f"""
SELECT '{table}' AS source_table, id, kind FROM (
    SELECT m.{key} AS id,
           CASE WHEN bool_and(s.{key} IS NULL) THEN 'extra' WHEN bool_or({differs}) THEN 'changed' END AS kind
    FROM (SELECT DISTINCT {", ".join(cols)} FROM {table}_decoded WHERE reason IS NULL) m
    LEFT JOIN (SELECT {src_cols} FROM {table}) s ON s.{key} = m.{key}
    GROUP BY m.{key}
) WHERE kind IS NOT NULL
UNION ALL
SELECT '{table}', {key}, 'missing' FROM {table} s
WHERE NOT EXISTS (SELECT 1 FROM {table}_decoded d WHERE d.reason IS NULL AND d.{key} = s.{key})"""


CAPTURE_GAPS_SQL = "WITH " + ALL_CHANGES_CTE + "\n" + "\nUNION ALL\n".join(
    _capture_gaps_part(t, "financial_id" if t == "financial_order" else "order_id") for t in _TABLES
)


def _draw_sql(salt: str) -> str:
    """The first 8 hex digits of md5('<salt>|' || event_hash) as an integer."""
    return f"CAST('0x' || substr(md5('{salt}|' || event_hash), 1, 8) AS BIGINT)"


def _seeded_money_cte() -> str:
    """CTEs ``routed`` and ``money``: each latest purchase with its draws and amounts."""
    from ledgerlake.operators import seed

    methods = "[" + ", ".join(f"'{m}'" for m in seed.PAYMENT_METHODS) + "]"
    counts = "[" + ", ".join(str(c) for c in seed.INSTALLMENT_COUNTS) + "]"
    product = "CASE " + " ".join(
        f"WHEN {_draw_sql('product')} % 100 < {below} THEN '{name}'" for name, below in seed.PRODUCT_THRESHOLDS
    ) + f" ELSE '{seed.PRODUCT_LAST}' END"
    status = "CASE " + " ".join(
        f"WHEN {_draw_sql('status')} % 100 < {below} THEN '{name}'" for name, below in seed.STATUS_THRESHOLDS
    ) + f" ELSE '{seed.STATUS_LAST}' END"
    return RAW_ROWS_CTE + f""",
routed AS (
    SELECT user_id, session_id, event_time, event_hash, premium_amount, {product} AS product_type,
           {methods}[{_draw_sql('method')} % {len(seed.PAYMENT_METHODS)} + 1] AS payment_method,
           {_draw_sql('discount')} % {seed.DISCOUNT_STEPS} AS discount_step,
           {status} AS payment_status,
           {counts}[{_draw_sql('installments')} % {len(seed.INSTALLMENT_COUNTS)} + 1] AS installments_if_any
    FROM purchases
),
money AS (
    SELECT *, premium_amount * discount_step // {seed.DISCOUNT_SCALE} AS discount_amount,
           premium_amount * {seed.TAX_PERCENT} // 100 AS tax_amount
    FROM routed
)"""


def _seeded_payments_sql() -> str:
    return "WITH " + _seeded_money_cte() + """
SELECT row_number() OVER (ORDER BY event_time, event_hash) AS financial_id,
       row_number() OVER (PARTITION BY product_type ORDER BY event_time, event_hash) AS order_id,
       product_type, user_id, session_id, event_time, event_hash, premium_amount, discount_amount, tax_amount,
       premium_amount + tax_amount - discount_amount AS final_amount, payment_method, payment_status,
       CAST(CASE WHEN payment_method = 'installments' THEN installments_if_any ELSE 1 END AS INTEGER) AS installments_count
FROM money"""


SEEDED_PAYMENTS_SQL = _seeded_payments_sql()


def _draw_wide_sql(salt: str, digits: int) -> str:
    return f"CAST('0x' || substr(md5('{salt}|' || event_hash), 1, {digits}) AS BIGINT)"


def _order_attributes_sql() -> str:
    from ledgerlake.operators import seed

    def pick(salt, values):
        items = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
        return f"CAST([{items}][{_draw_sql(salt)} % {len(values)} + 1] AS VARCHAR)"

    def between(salt, low, high, digits=8):
        return f"CAST({low} + {_draw_wide_sql(salt, digits)} % {high - low + 1} AS VARCHAR)"

    makes = list(seed.VEHICLE_MODELS)
    model_cases = " ".join(
        f"WHEN make = '{m}' THEN [{', '.join(repr(v) for v in seed.VEHICLE_MODELS[m])}]" for m in makes
    ).replace('"', "'")
    tier_index = f"({_draw_sql('plan_tier')} % {len(seed.PLAN_TIERS)} + 1)"
    attrs = {
        "third": {
            "vehicle_type": pick("vehicle_type", seed.VEHICLE_TYPES),
            "vehicle_usage": pick("vehicle_usage", seed.VEHICLE_USAGES),
            "no_claim_discount_pct": pick("no_claim_discount_pct", seed.NO_CLAIM_DISCOUNT_PCTS),
            "coverage_amount": pick("coverage_amount", seed.THIRD_COVERAGES),
        },
        "body": {
            "vehicle_make": "make",
            "vehicle_model": f"CAST(models[{_draw_sql('vehicle_model')} % len(models) + 1] AS VARCHAR)",
            "vehicle_year": between("vehicle_year", *seed.VEHICLE_YEARS),
            "coverage_amount": pick("coverage_amount", seed.BODY_COVERAGES),
            "has_natural_disaster_cover": between("has_natural_disaster_cover", 0, 1),
        },
        "medical": {
            "plan_tier": f"CAST([{', '.join(repr(t) for t in seed.PLAN_TIERS)}][{tier_index}] AS VARCHAR)".replace('"', "'"),
            "num_insured": between("num_insured", *seed.NUM_INSURED),
            "has_dental": between("has_dental", 0, 1),
            "has_vision": between("has_vision", 0, 1),
            "annual_limit": f"CAST([{', '.join(str(v) for v in seed.ANNUAL_LIMITS)}][{tier_index}] AS VARCHAR)",
        },
        "fire": {
            "property_type": pick("property_type", seed.PROPERTY_TYPES),
            "property_area_m2": between("property_area_m2", *seed.PROPERTY_AREA_M2),
            "building_value": between("building_value", *seed.BUILDING_VALUE, digits=12),
            "contents_value": between("contents_value", *seed.CONTENTS_VALUE, digits=12),
        },
    }
    parts = []
    for product, columns in attrs.items():
        columns = dict(columns, insurer=pick("insurer", seed.INSURERS))
        for name, expr in columns.items():
            parts.append(
                f"SELECT '{product}' AS product_type, order_id, '{name}' AS attribute, {expr} AS value "
                f"FROM orders WHERE product_type = '{product}'"
            )
    return "WITH " + _seeded_money_cte() + f""",
seeded AS (
SELECT row_number() OVER (PARTITION BY product_type ORDER BY event_time, event_hash) AS order_id, product_type, event_hash
FROM money
),
orders AS (
    SELECT *, {pick('vehicle_make', makes)} AS make,
           CASE {model_cases} END AS models
    FROM seeded
)
""" + "\nUNION ALL\n".join(parts)


SEEDED_ORDER_ATTRIBUTES_SQL = _order_attributes_sql()

# --- Upkeep and lookups ---------------------------------------------------------------

COMPACTED_RAW_EVENTS_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT year(event_time) * 100 + month(event_time) AS month, event_time, event_hash, user_id, session_id,
       event_type, channel, premium_amount, city, device_type, signup_date, log_time AS version_time
FROM latest"""

BUSIEST_USER_HISTORY_SQL = "WITH " + RAW_ROWS_CTE + """,
busiest AS (
    SELECT user_id FROM raw WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY event_time, event_hash) AS INTEGER) AS seq, event_time, event_hash,
       session_id, event_type, channel, premium_amount
FROM latest WHERE user_id = (SELECT user_id FROM busiest)"""

THIRD_PARTY_OCTOBER_SLICE_SQL = "WITH " + WIDE_CTE + """
SELECT event_time, event_hash, order_id, financial_id, insurer, premium_amount, final_amount, payment_status
FROM wide WHERE product_type = 'third'
  AND event_time >= TIMESTAMP '2025-10-01 00:00:00' AND event_time < TIMESTAMP '2025-11-01 00:00:00'"""

CITY_REVENUE_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT lower(trim(nfc_normalize(city))) AS city_key, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       CAST(sum(premium_amount) AS BIGINT) AS total_premium
FROM purchases GROUP BY 1"""


def _capture_sql(table: str, cursor: str) -> str:
    from ledgerlake.schemas import change_topic, table_columns

    fields = ", ".join(
        f"'{c}', " + (f"epoch_ms(CAST({c} AS TIMESTAMPTZ))" if k == "epoch_ms" else c)
        for c, k in table_columns(table).items()
    )
    return (
        f"SELECT '{change_topic(table)}' AS topic, CAST({cursor} AS BIGINT) AS cursor_value, "
        f"CAST(json_object({fields}) AS VARCHAR) AS payload FROM {table}"
    )


FULL_CAPTURE_SQL = "\nUNION ALL\n".join(
    _capture_sql(t, "financial_id" if t == "financial_order" else "order_id") for t in _TABLES
)


# Quarantined messages per broker day, topic and reason.
REJECT_REASONS_DAILY_SQL = "WITH " + DECODED_EVENTS_CTE + "," + ALL_CHANGES_CTE + """,
rejects AS (
    SELECT 'user_events' AS topic, log_time, reason FROM decoded WHERE reason IS NOT NULL
    UNION ALL SELECT topic, log_time, reason FROM financial_order_decoded WHERE reason IS NOT NULL
    UNION ALL SELECT topic, log_time, reason FROM third_order_decoded WHERE reason IS NOT NULL
    UNION ALL SELECT topic, log_time, reason FROM body_order_decoded WHERE reason IS NOT NULL
    UNION ALL SELECT topic, log_time, reason FROM medical_order_decoded WHERE reason IS NOT NULL
    UNION ALL SELECT topic, log_time, reason FROM fire_order_decoded WHERE reason IS NOT NULL
)
SELECT CAST(log_time AS DATE) AS day, topic, reason, count(*) AS messages FROM rejects GROUP BY ALL"""

QUOTES_BEFORE_PURCHASE_SQL = "WITH " + RAW_ROWS_CTE + """
SELECT p.event_time, p.event_hash, p.user_id, p.premium_amount, count(q.event_hash) AS quotes,
       max(q.event_time) AS quote_time,
       arg_max(q.premium_amount, (q.event_time, q.event_hash)) AS quote_premium,
       date_diff('second', max(q.event_time), p.event_time) AS wait_seconds,
       p.premium_amount - nullif(arg_max(q.premium_amount, (q.event_time, q.event_hash)), 0) AS price_change
FROM purchases p
LEFT JOIN latest q ON q.event_type = 'quote_view' AND q.user_id = p.user_id AND q.session_id = p.session_id
    AND p.session_id <> '' AND q.event_time <= p.event_time
GROUP BY p.event_time, p.event_hash, p.user_id, p.premium_amount"""

REVENUE_BY_REPORT_DAY_SQL = "WITH " + DECODED_EVENTS_CTE + """,
buys AS (
    SELECT *, CAST(event_time AS DATE) AS event_day, CAST(log_time AS DATE) AS arrived
    FROM parsed WHERE event_type = 'purchase'
),
reports AS (SELECT DISTINCT event_day, arrived AS known_day FROM buys),
known AS (
    SELECT r.event_day, r.known_day, coalesce(b.premium_amount, 0) AS premium
    FROM reports r JOIN buys b ON b.event_day = r.event_day AND b.arrived <= r.known_day
    QUALIFY row_number() OVER (PARTITION BY r.known_day, b.event_time, b.event_hash
        ORDER BY b.log_time DESC, b.log_partition DESC, b.log_offset DESC) = 1
),
totals AS (
    SELECT event_day, known_day, count(*) AS purchases, CAST(sum(premium) AS BIGINT) AS total_premium
    FROM known GROUP BY ALL
)
SELECT *, total_premium - coalesce(lag(total_premium) OVER (PARTITION BY event_day ORDER BY known_day), 0)
    AS premium_change
FROM totals"""

_MONTH = "CAST(year({0}) * 100 + month({0}) AS INTEGER)"
WAREHOUSE_MONTHS_SQL = "WITH " + WIDE_CTE + f"""
SELECT 'raw_user_events' AS table_name, {_MONTH.format("event_time")} AS month, count(*) AS row_count,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN premium_amount ELSE 0 END) AS BIGINT) AS total_premium
FROM latest GROUP BY month
UNION ALL
SELECT 'revenue_rollup_hourly', {_MONTH.format("event_time")} AS month,
       count(DISTINCT (date_trunc('hour', event_time), channel, city)), CAST(sum(premium_amount) AS BIGINT)
FROM purchases GROUP BY month
UNION ALL
SELECT 'purchase_enriched_denorm', {_MONTH.format("event_time")} AS month, count(*), CAST(sum(premium_amount) AS BIGINT)
FROM wide GROUP BY month
UNION ALL
SELECT 'financial_order_mirror', {_MONTH.format("event_time")} AS month, count(*), CAST(sum(premium_amount) AS BIGINT)
FROM financial_order_latest GROUP BY month
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT '{p}_order_mirror', {_MONTH.format('event_time')} AS month, count(*), NULL FROM {p}_order_latest GROUP BY month"
    for p in _PRODUCTS
)

OPEN_QUOTES_SQL = "WITH " + RAW_ROWS_CTE + """,
open AS (
    SELECT q.* FROM latest q
    WHERE event_type = 'quote_view' AND premium_amount > 0 AND user_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM purchases p WHERE p.user_id = q.user_id AND p.event_time >= q.event_time)
)
SELECT user_id, count(*) OVER u AS open_quotes, event_time AS quote_time, premium_amount AS quote_premium,
       min(premium_amount) OVER u AS lowest_premium, channel, city, device_type
FROM open WINDOW u AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_hash DESC) = 1"""

ENRICHMENT_DELAYS_SQL = "WITH " + WIDE_CTE + f""",
arrived AS (
    SELECT w.event_time, 1 AS rank, min(p.log_time) AS came, w.event_hash
    FROM wide w JOIN parsed p USING (event_time, event_hash) GROUP BY ALL
    UNION ALL
    SELECT w.event_time, 2, min(f.log_time), w.event_hash
    FROM wide w JOIN financial_order_decoded f USING (financial_id) GROUP BY ALL
    UNION ALL
    SELECT w.event_time, 3, min(o.log_time), w.event_hash
    FROM wide w JOIN ({" UNION ALL ".join(f"SELECT '{p}' AS product_type, order_id, log_time FROM {p}_order_decoded" for p in _PRODUCTS)}) o
    USING (product_type, order_id) GROUP BY ALL
),
complete AS (
    SELECT *, CAST(floor(date_diff('microsecond', event_time, CAST(came AS TIMESTAMP)) / 1000000) AS BIGINT) AS delay FROM arrived
    QUALIFY row_number() OVER (PARTITION BY event_time, event_hash ORDER BY came DESC, rank) = 1
)
SELECT CAST(event_time AS DATE) AS day, ['event', 'payment', 'product'][rank] AS last_input, count(*) AS purchases,
       count(*) FILTER (WHERE delay <= 300) AS on_time, quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM complete GROUP BY ALL"""


# Purchases whose payment came within 72 hours of them, or can no longer come.
PAYMENT_MATCHES_SQL = "WITH " + DECODED_EVENTS_CTE + "," + decoded_changes_cte("financial_order") + """,
clock AS (
    SELECT least((SELECT max(log_time) FROM event_log WHERE topic = 'user_events'),
                 (SELECT max(log_time) FROM change_log WHERE topic = 'ops.financial_order')) AS now
),
sent AS (
    SELECT b.event_time, b.event_hash, b.log_time, f.financial_id, f.event_time = b.event_time AS same_time
    FROM parsed b LEFT JOIN (SELECT * FROM financial_order_decoded WHERE reason IS NULL) f
        ON f.user_id = b.user_id AND f.session_id = b.session_id
        AND f.log_time BETWEEN b.log_time - INTERVAL 72 HOURS AND b.log_time + INTERVAL 72 HOURS
    WHERE b.event_type = 'purchase'
)
SELECT event_time, event_hash, CASE WHEN count(financial_id) > 0 THEN 'matched' ELSE 'expired' END AS state,
       coalesce(max(financial_id) FILTER (WHERE same_time), max(financial_id)) AS financial_id
FROM sent GROUP BY event_time, event_hash
HAVING count(financial_id) > 0 OR max(log_time) + INTERVAL 72 HOURS < (SELECT now FROM clock)"""


# Where each change topic's partitions stop with at most one broken message in 1,000 offsets.
MIRROR_STALLS_SQL = "WITH " + ALL_CHANGES_CTE + f""",
messages AS ({" UNION ALL ".join(f"SELECT topic, log_partition, log_offset, reason FROM {t}_decoded" for t in _TABLES)}),
blocks AS (
    SELECT topic, log_partition, log_offset // 1000 AS block FROM messages WHERE reason IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
),
stops AS (SELECT topic, log_partition, min(block) * 1000 AS stop_offset FROM blocks GROUP BY ALL)
SELECT topic, log_partition, stop_offset,
       count(*) FILTER (WHERE reason IS NULL AND (stop_offset IS NULL OR log_offset < stop_offset)) AS mirrored,
       count(*) FILTER (WHERE log_offset >= stop_offset) AS waiting
FROM messages LEFT JOIN stops USING (topic, log_partition) GROUP BY ALL"""


def _mirror_repairs_part(table: str) -> str:
    from ledgerlake.schemas import table_columns

    payments = table == "financial_order"
    cols = table_columns(table)
    values = ", ".join(f"date_trunc('second', CAST({c} AS TIMESTAMP))" if k == "epoch_ms" else c for c, k in cols.items())
    key = "product_type, order_id" if payments else "order_id"
    product = "product_type" if payments else f"'{table.removesuffix('_order')}'"
    newest = "financial_id" if payments else "created_at"
    return f"""
SELECT '{table}_mirror' AS mirror, {product} AS product_type, order_id,
       CASE WHEN have IS NULL THEN 'missing' WHEN want IS NULL THEN 'extra' ELSE 'outdated' END AS kind,
       {"fid" if payments else "CAST(NULL AS BIGINT)"} AS financial_id
FROM (SELECT {key}, row({values}) AS want{", financial_id AS fid" if payments else ""} FROM {table}
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {newest} DESC) = 1)
FULL JOIN (SELECT {key}, row({values}) AS have FROM {table}_latest) USING ({key})
WHERE want IS DISTINCT FROM have"""


# Rows of the five mirrors that differ from their operational tables.
MIRROR_REPAIRS_SQL = "WITH " + ALL_CHANGES_CTE + "\n" + "\nUNION ALL\n".join(_mirror_repairs_part(t) for t in _TABLES)
