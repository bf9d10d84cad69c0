"""Reference statements, in DuckDB SQL, of what the deterministic jobs return.

They restate each job's definition over the raw tables (registered as views
named ``feed_actions``, ``message_actions``, ``experiment_plans``,
``activity_cube`` and ``sent_notifications``) with an independent engine,
and the tests compare the Spark jobs with them. Parameters are the jobs'
standard ones. Timestamps are handled as UTC instants throughout.
"""

from __future__ import annotations

# Building blocks ---------------------------------------------------------------

_UTC_DATE = "CAST(timezone('UTC', {t}) AS DATE)"


def _bucket(seconds: int, t: str = "time") -> str:
    return f"to_timestamp(floor(epoch({t}) / {seconds}) * {seconds})"


def _date(t: str) -> str:
    return _UTC_DATE.format(t=t)


def _feed_buckets(seconds: int, where: str = "TRUE", by: str = "") -> str:
    by_sel = f"{by}, " if by else ""
    return f"""
    SELECT {by_sel}{_bucket(seconds)} AS ts,
           count(DISTINCT user_id) AS users_feed,
           count_if(action = 'like')::BIGINT AS likes,
           count_if(action = 'view')::BIGINT AS views
    FROM feed_actions WHERE {where}
    GROUP BY ALL"""


def _message_buckets(seconds: int, where: str = "TRUE", by: str = "") -> str:
    by_sel = f"{by}, " if by else ""
    return f"""
    SELECT {by_sel}{_bucket(seconds)} AS ts,
           count(DISTINCT user_id) AS users_msg,
           count(receiver_id) AS messages_sent
    FROM message_actions WHERE {where}
    GROUP BY ALL"""


def _interval_wide(seconds: int, where: str = "TRUE", by: str = "") -> str:
    on = "f.ts = m.ts" + (f" AND f.{by} IS NOT DISTINCT FROM m.{by}" if by else "")
    by_sel = f"f.{by}, " if by else ""
    return f"""
    SELECT {by_sel}f.ts, f.users_feed, m.users_msg, f.likes, f.views,
           f.likes::DOUBLE / nullif(f.views, 0) AS ctr, m.messages_sent
    FROM ({_feed_buckets(seconds, where, by)}) f
    JOIN ({_message_buckets(seconds, where, by)}) m ON {on}"""


_ALERT_METRICS = ["users_feed", "users_msg", "likes", "views", "ctr", "messages_sent"]


def _long(wide: str, ids: str, metrics: list[str]) -> str:
    parts = [f"SELECT {ids}, '{m}' AS metric, {m}::DOUBLE AS value FROM ({wide}) w" for m in metrics]
    return "\nUNION ALL\n".join(parts)


def _fenced(series: str, part: str = "metric") -> str:
    return f"""
    SELECT *, q75 + 3 * (q75 - q25) AS up, q25 - 3 * (q75 - q25) AS low FROM (
        SELECT *,
               CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
               CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.75) OVER w5 END AS q75
        FROM ({series}) s
        WINDOW w5 AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    ) q"""


def _judged(series: str, part: str = "metric") -> str:
    return f"""
    SELECT *, coalesce(value > up_band OR value < low_band, FALSE) AS is_alert,
           lag(value) OVER (PARTITION BY {part} ORDER BY ts) AS previous
    FROM (
        SELECT *,
               CASE WHEN count(up) OVER w3 >= 2 THEN avg(up) OVER w3 END AS up_band,
               CASE WHEN count(low) OVER w3 >= 2 THEN avg(low) OVER w3 END AS low_band
        FROM ({_fenced(series, part)}) f
        WINDOW w3 AS (PARTITION BY {part} ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
    ) b"""


def _step(judged: str) -> str:
    return f"""
    SELECT *, abs(diff) AS abs_diff,
           CASE WHEN diff < 0 THEN 'up' WHEN diff >= 0 THEN 'down' END AS direction
    FROM (SELECT *, CASE WHEN previous <> 0 THEN 1 - value / previous END AS diff FROM ({judged}) j) d"""


# The live check at 2026-03-20 14:31 UTC: rows since 00:00 of the day before.
_LOOKBACK_CLOSED = "time >= TIMESTAMPTZ '2026-03-19 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-20 14:30:00+00'"
_LOOKBACK_OPEN = "time >= TIMESTAMPTZ '2026-03-19 00:00:00+00' AND time <= TIMESTAMPTZ '2026-03-20 14:31:00+00'"


def _latest_alerts(where: str) -> str:
    series = _long(_interval_wide(900, where), "ts", _ALERT_METRICS)
    return f"""
    SELECT ts, metric, value, previous, diff, abs_diff, direction FROM (
        SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS r FROM ({_step(_judged(series))}) s
    ) x WHERE r = 1 AND is_alert"""


# Bucket metrics and alerts -----------------------------------------------------

INTERVAL_FEED_METRICS = f"""
SELECT ts, {_date('ts')} AS date, strftime(timezone('UTC', ts), '%H:%M') AS hm,
       users_feed, likes, views, likes::DOUBLE / nullif(views, 0) AS ctr
FROM ({_feed_buckets(900)}) f
"""

INTERVAL_MESSAGE_METRICS = f"""
SELECT ts, {_date('ts')} AS date, strftime(timezone('UTC', ts), '%H:%M') AS hm, users_msg, messages_sent
FROM ({_message_buckets(900)}) m
"""

INTERVAL_METRICS = f"""
SELECT ts, {_date('ts')} AS date, strftime(timezone('UTC', ts), '%H:%M') AS hm,
       users_feed, users_msg, likes, views, ctr, messages_sent
FROM ({_interval_wide(900)}) w
"""

STEP_CHANGE = f"""
SELECT ts, metric, value, previous, diff, abs_diff, direction
FROM ({_step(_judged(_long(_interval_wide(900), 'ts', _ALERT_METRICS)))}) s
"""

IQR_BAND = f"""
SELECT ts, metric, value, q25, q75, up, low FROM ({_fenced(_long(_interval_wide(900), 'ts', _ALERT_METRICS))}) f
"""

ALERT_BACKTEST = f"""
SELECT ts, metric, value, up_band, low_band, is_alert
FROM ({_judged(_long(_interval_wide(900), 'ts', _ALERT_METRICS))}) j
"""

HOURLY_ALERT_BACKTEST = f"""
SELECT ts, metric, value, up_band, low_band, is_alert
FROM ({_judged(_long(_interval_wide(3600), 'ts', _ALERT_METRICS))}) j
"""

_SEGMENTS = ["os", "gender", "age", "country", "city", "source"]


def _segmented(log: str, metrics: dict[str, str]) -> str:
    """Metrics per bucket, dimension and segment of ``log``."""
    return "\nUNION ALL\n".join(
        f"SELECT {_bucket(900)} AS ts, '{d}' AS dimension, {d}::VARCHAR AS segment, '{m}' AS metric, ({v})::DOUBLE AS value FROM {log} GROUP BY ALL"
        for d in _SEGMENTS for m, v in metrics.items()
    )


_FEED_VALUES = {
    "users_feed": "count(DISTINCT user_id)", "likes": "count_if(action = 'like')", "views": "count_if(action = 'view')",
    "ctr": "count_if(action = 'like')::DOUBLE / nullif(count_if(action = 'view'), 0)",
}
_MESSAGE_VALUES = {"users_msg": "count(DISTINCT user_id)", "messages_sent": "count(receiver_id)"}

ALERT_DRIVERS = f"""
WITH judged AS ({_judged(_long(_interval_wide(900), 'ts', _ALERT_METRICS))}),
alerts AS (
    SELECT * FROM (SELECT ts, metric, is_alert, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS before, value - previous AS change FROM judged) j
    WHERE is_alert
),
vals AS ({_segmented('feed_actions', _FEED_VALUES)} UNION ALL {_segmented('message_actions', _MESSAGE_VALUES)}),
sides AS (
    SELECT a.ts, a.metric, a.change, v.dimension, v.segment, max(v.value) FILTER (v.ts = a.ts) AS value, max(v.value) FILTER (v.ts = a.before) AS previous
    FROM alerts a JOIN vals v ON v.metric = a.metric AND v.ts IN (a.ts, a.before) GROUP BY ALL
),
filled AS (
    SELECT * REPLACE (CASE WHEN metric = 'ctr' THEN value ELSE coalesce(value, 0) END AS value,
                      CASE WHEN metric = 'ctr' THEN previous ELSE coalesce(previous, 0) END AS previous) FROM sides
)
SELECT ts, metric, dimension, segment, value, previous, 1 - value / nullif(previous, 0) AS diff,
       CASE WHEN metric <> 'ctr' THEN (value - previous) / nullif(change, 0) END AS contribution
FROM filled
"""

SEGMENT_METRIC_ALERTS = f"""
SELECT os, ts, metric, value, up_band, low_band, is_alert
FROM ({_judged(_long(_interval_wide(900, by='os'), 'os, ts', _ALERT_METRICS), 'os, metric')}) j
"""

METRIC_ALERTS = _latest_alerts(_LOOKBACK_CLOSED)

ALERT_MESSAGES = f"""
SELECT 'alert|' || strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M') || '|' || metric AS message_key,
       'alert' AS kind, TIMESTAMPTZ '2026-03-20 14:31:00+00' AS as_of, 'chat:analytics-team' AS recipient,
       CASE WHEN direction = 'up' THEN '[UP]' ELSE '[DOWN]' END || ' Metric ' || metric || ' at '
       || strftime(timezone('UTC', ts), '%H:%M') || ' UTC' || chr(10)
       || 'Current value: ' || coalesce(printf('%.2f', round_even(value, 2)), 'n/a') || chr(10)
       || 'Previous bucket: ' || coalesce(printf('%.2f', round_even(previous, 2)), 'n/a') || chr(10)
       || 'Change: ' || coalesce(printf('%+.2f', round_even(CASE WHEN previous <> 0 THEN value / previous - 1 END * 100, 2)) || '%', 'n/a') AS body
FROM ({METRIC_ALERTS}) a
"""

METRIC_ALERTS_OPEN_BUCKET = _latest_alerts(_LOOKBACK_OPEN)

ALERT_CHART_SERIES = f"""
WITH fenced AS ({_fenced(_long(_interval_wide(900, _LOOKBACK_CLOSED), 'ts', _ALERT_METRICS))}),
alerting AS ({METRIC_ALERTS})
SELECT metric, ts, strftime(timezone('UTC', ts), '%H:%M') AS hm, value,
       CASE WHEN count(up) OVER w >= 2 THEN avg(up) OVER w END AS up_centred,
       CASE WHEN count(low) OVER w >= 2 THEN avg(low) OVER w END AS low_centred
FROM fenced WHERE metric IN (SELECT metric FROM alerting)
WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

# Daily metrics ------------------------------------------------------------------

_DAILY_FEED = f"""
SELECT {_date('time')} AS date, count(DISTINCT user_id) AS dau,
       count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views
FROM feed_actions {{where}} GROUP BY 1"""

_DAILY_MESSAGES = f"""
SELECT {_date('time')} AS date, count(*) AS messages, count(DISTINCT user_id) AS dau_msg
FROM message_actions {{where}} GROUP BY 1"""


def _daily(where: str = "") -> str:
    return f"""
    SELECT f.date, f.dau, f.likes, f.views, f.likes::DOUBLE / nullif(f.views, 0) AS ctr, m.messages, m.dau_msg
    FROM ({_DAILY_FEED.format(where=where)}) f JOIN ({_DAILY_MESSAGES.format(where=where)}) m ON f.date = m.date"""


_DAILY_METRICS = ["dau", "dau_msg", "likes", "views", "ctr", "messages"]

DAILY_FEED_METRICS = f"""
SELECT date, dau, likes, views, likes::DOUBLE / nullif(views, 0) AS ctr FROM ({_DAILY_FEED.format(where='')}) f
"""

DAILY_MESSAGE_METRICS = f"SELECT date, messages, dau_msg FROM ({_DAILY_MESSAGES.format(where='')}) m"

DAILY_METRICS = _daily()

DAILY_METRICS_LONG = _long(_daily(), "date", _DAILY_METRICS)

DAILY_BASELINE_CHANGES = f"""
WITH long AS ({DAILY_METRICS_LONG})
SELECT d.date, d.metric, d.value,
       CASE WHEN count(p.value) > 0 THEN avg(p.value) END AS week_avg,
       count(p.value)::INTEGER AS days,
       CASE WHEN avg(p.value) <> 0 THEN d.value / avg(p.value) - 1 END AS change
FROM long d LEFT JOIN long p ON p.metric = d.metric AND p.date BETWEEN d.date - 7 AND d.date - 1
GROUP BY d.date, d.metric, d.value
"""

LATEST_METRIC_VALUES = f"""
SELECT metric, date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY date DESC) AS r FROM ({DAILY_METRICS_LONG}) l
) x WHERE r = 1
"""

DAILY_METRICS_BY_GROUP = f"""
SELECT exp_group, {_date('time')} AS date, count(DISTINCT user_id) AS dau,
       count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views,
       count_if(action = 'like')::DOUBLE / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY 1, 2
"""

# Report day 2026-03-28 (as_of 2026-03-29).
_FULL_WINDOW = "WHERE time >= TIMESTAMPTZ '2026-03-21 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-29 00:00:00+00'"

FULL_REPORT_CSV = f"""
SELECT (row_number() OVER (ORDER BY date) - 1)::INTEGER AS idx, date, dau, likes, views, ctr, messages, dau_msg
FROM ({_daily(_FULL_WINDOW)}) d
"""

FULL_DAILY_REPORT = f"""
WITH long AS ({_long(_daily(_FULL_WINDOW), 'date', _DAILY_METRICS)})
SELECT d.date AS report_date, d.metric, d.value,
       avg(p.value) AS week_avg,
       CASE WHEN avg(p.value) <> 0 THEN d.value / avg(p.value) - 1 END AS change
FROM long d LEFT JOIN long p ON p.metric = d.metric AND p.date < d.date
WHERE d.date = DATE '2026-03-28'
GROUP BY d.date, d.metric, d.value
"""

FEED_DAILY_REPORT = f"""
SELECT date AS report_date, dau, likes, views, likes::DOUBLE / nullif(views, 0) AS ctr
FROM ({_DAILY_FEED.format(where="WHERE time >= TIMESTAMPTZ '2026-03-28 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-29 00:00:00+00'")}) f
"""

REPORT_CHART_SERIES = f"""
WITH feed_days AS (
    SELECT date, dau, likes, views, likes::DOUBLE / nullif(views, 0) AS ctr
    FROM ({_DAILY_FEED.format(where="WHERE time >= TIMESTAMPTZ '2026-03-22 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-29 00:00:00+00'")}) f
),
feed_long AS ({_long('SELECT * FROM feed_days', 'date', ['dau', 'ctr', 'likes', 'views'])}),
full_long AS ({_long(_daily(_FULL_WINDOW), 'date', ['messages', 'ctr', 'likes', 'views'])})
SELECT 'feed' AS chart, date, strftime(date, '%a %d/%m') AS label, metric, value, NULL::DOUBLE AS mean_line FROM feed_long
UNION ALL
SELECT 'full', date, strftime(date, '%a %d/%m'), metric, value,
       avg(CASE WHEN date <> DATE '2026-03-28' THEN value END) OVER (PARTITION BY metric)
FROM full_long
"""

# Cube ---------------------------------------------------------------------------

USER_PROFILES = "SELECT DISTINCT user_id, gender, age, os FROM message_actions"

USER_FEED_ACTIVITY = f"""
SELECT {_date('time')} AS event_date, user_id, gender, age, os,
       count_if(action = 'view')::BIGINT AS views, count_if(action = 'like')::BIGINT AS likes
FROM feed_actions {{where}} GROUP BY 1, 2, 3, 4, 5
"""

SENDER_STATS = f"""
SELECT {_date('time')} AS event_date, user_id, count(receiver_id) AS messages_sent,
       count(DISTINCT receiver_id) AS users_sent
FROM message_actions {{where}} GROUP BY 1, 2
"""

RECEIVER_STATS = f"""
SELECT {_date('time')} AS event_date, receiver_id, count(*) AS messages_received,
       count(DISTINCT user_id) AS users_received
FROM message_actions WHERE receiver_id IS NOT NULL {{and_where}} GROUP BY 1, 2
"""

_USER_MESSAGE_ACTIVITY = f"""
SELECT coalesce(s.event_date, r.event_date) AS event_date, coalesce(s.user_id, r.receiver_id) AS user_id,
       s.messages_sent, s.users_sent, r.messages_received, r.users_received
FROM ({SENDER_STATS}) s FULL JOIN ({RECEIVER_STATS}) r
  ON s.event_date = r.event_date AND s.user_id = r.receiver_id
"""

_PROFILED = f"""
SELECT a.event_date, a.user_id, p.gender, p.age, p.os,
       a.messages_sent, a.users_sent, a.messages_received, a.users_received
FROM ({_USER_MESSAGE_ACTIVITY}) a JOIN ({USER_PROFILES}) p ON a.user_id = p.user_id
"""

_USER_DAY = f"""
SELECT coalesce(f.event_date, m.event_date) AS event_date, coalesce(f.user_id, m.user_id) AS user_id,
       CASE WHEN f.user_id IS NOT NULL THEN f.gender ELSE m.gender END AS gender,
       CASE WHEN f.user_id IS NOT NULL THEN f.age ELSE m.age END AS age,
       CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE m.os END AS os,
       coalesce(f.views, 0)::BIGINT AS views, coalesce(f.likes, 0)::BIGINT AS likes,
       coalesce(m.messages_received, 0)::BIGINT AS messages_received,
       coalesce(m.messages_sent, 0)::BIGINT AS messages_sent,
       coalesce(m.users_sent, 0)::BIGINT AS users_sent,
       coalesce(m.users_received, 0)::BIGINT AS users_received
FROM ({USER_FEED_ACTIVITY}) f FULL JOIN ({_PROFILED}) m
  ON f.event_date = m.event_date AND f.user_id = m.user_id AND f.gender IS NOT DISTINCT FROM m.gender
 AND f.age IS NOT DISTINCT FROM m.age AND f.os IS NOT DISTINCT FROM m.os
"""


def _slices(activity: str) -> str:
    parts = []
    for d in ("os", "gender", "age"):
        parts.append(
            f"""SELECT event_date, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value,
               sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
               sum(messages_received)::BIGINT AS messages_received, sum(messages_sent)::BIGINT AS messages_sent,
               sum(users_sent)::BIGINT AS users_sent, sum(users_received)::BIGINT AS users_received
            FROM ({activity}) a GROUP BY 1, 2, 3"""
        )
    return "\nUNION ALL\n".join(parts)


def _fill(sql: str, where: str) -> str:
    return sql.replace("{where}", f"WHERE {where}" if where else "").replace(
        "{and_where}", f"AND {where}" if where else ""
    )


USER_FEED_ACTIVITY_ALL = _fill(USER_FEED_ACTIVITY, "")
SENDER_STATS_ALL = _fill(SENDER_STATS, "")
RECEIVER_STATS_ALL = _fill(RECEIVER_STATS, "")
USER_MESSAGE_ACTIVITY = _fill(_USER_MESSAGE_ACTIVITY, "")
PROFILED_MESSAGE_ACTIVITY = _fill(_PROFILED, "")
USER_DAY_ACTIVITY = _fill(_USER_DAY, "")
DIMENSION_SLICES = _slices(USER_DAY_ACTIVITY)

# Profiles always come from all message rows; only the activity is limited to the day.
_DAY_FILTER = "time >= TIMESTAMPTZ '2026-03-28 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-29 00:00:00+00'"
DAILY_CUBE_ETL = _slices(_USER_DAY.replace(
    "{where}", f"WHERE {_DAY_FILTER}").replace("{and_where}", f"AND {_DAY_FILTER}"))

CUBE_BACKFILL_MERGE = f"""
WITH logged AS (
    SELECT DISTINCT {_date('time')} AS d FROM feed_actions
    UNION SELECT DISTINCT {_date('time')} FROM message_actions
)
SELECT event_date, dimension, dimension_value, views, likes, messages_received, messages_sent,
       users_sent, users_received
FROM activity_cube WHERE event_date NOT IN (SELECT d FROM logged)
UNION ALL
{DIMENSION_SLICES}
"""

# Experiments --------------------------------------------------------------------

_AB_WINDOW = "time >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-15 00:00:00+00'"


def _units(where: str, arms: str | None = None) -> str:
    arm_filter = f" AND exp_group IN ({arms})" if arms else ""
    return f"""
    SELECT exp_group, user_id, count_if(action = 'like')::BIGINT AS likes,
           count_if(action = 'view')::BIGINT AS views,
           count_if(action = 'like')::DOUBLE / nullif(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions WHERE {where}{arm_filter} GROUP BY 1, 2"""


USER_CTR = _units(_AB_WINDOW)

GROUP_SIZES = f"""
SELECT exp_group, count(user_id) AS user_id, count(likes) AS likes, count(views) AS views, count(ctr) AS ctr
FROM ({USER_CTR}) u GROUP BY 1
"""

POOLED_CTR = f"""
SELECT exp_group, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes)::DOUBLE / nullif(sum(views), 0) AS pooled_ctr
FROM ({USER_CTR}) u GROUP BY 1
"""

SMOOTHED_CTR = f"""
SELECT u.exp_group, u.user_id, u.likes, u.views, (u.likes + 5 * p.pooled_ctr) / (u.views + 5) AS smoothed_ctr
FROM ({USER_CTR}) u JOIN ({POOLED_CTR}) p ON u.exp_group = p.exp_group
"""

LINEARIZED_LIKES = f"""
WITH u AS ({_units(_AB_WINDOW, '0, 3')}),
g AS (SELECT sum(likes)::DOUBLE / nullif(sum(views), 0) AS gc FROM u WHERE exp_group = 0)
SELECT exp_group, user_id, likes, views, likes - (SELECT gc FROM g) * views AS linearized_likes FROM u
"""

PLAN_UNITS = f"""
WITH arms AS (
    SELECT exp_id, 'control' AS role, control_group AS exp_group, start_date, end_date FROM experiment_plans
    UNION ALL
    SELECT exp_id, 'treatment', treatment_group, start_date, end_date FROM experiment_plans
)
SELECT a.exp_id, a.role, a.exp_group, f.user_id,
       count_if(f.action = 'like')::BIGINT AS likes, count_if(f.action = 'view')::BIGINT AS views,
       count_if(f.action = 'like')::DOUBLE / nullif(count_if(f.action = 'view'), 0) AS ctr
FROM arms a JOIN feed_actions f
  ON f.exp_group = a.exp_group AND {_date('f.time')} BETWEEN a.start_date AND a.end_date
GROUP BY 1, 2, 3, 4
"""

_BUCKET = "(CAST('0x' || substr(md5(CAST(user_id AS VARCHAR)), 1, 13) AS BIGINT) % 50)::INTEGER"

BUCKET_CTR = f"""
SELECT exp_group, {_BUCKET} AS bucket, count(*) AS users, sum(likes)::BIGINT AS likes,
       sum(views)::BIGINT AS views, sum(likes)::DOUBLE / nullif(sum(views), 0) AS bucket_ctr
FROM ({_units(_AB_WINDOW, '1, 2')}) u GROUP BY 1, 2
"""


def _histogram(bins_expr: str) -> str:
    return f"""
    WITH v AS (SELECT exp_group, ctr FROM ({_units(_AB_WINDOW, '1, 2')}) u WHERE ctr IS NOT NULL AND NOT isnan(ctr)),
    s AS (
        SELECT min(ctr) AS lo, max(ctr) AS hi, count(ctr) AS n,
               quantile_cont(ctr, 0.25) AS q25, quantile_cont(ctr, 0.75) AS q75 FROM v
    ),
    e AS (SELECT lo, hi, {bins_expr} AS bins FROM s),
    binned AS (
        SELECT v.exp_group,
               CASE WHEN e.hi > e.lo THEN least(floor((v.ctr - e.lo) / ((e.hi - e.lo) / e.bins)), e.bins - 1)
                    ELSE 0 END::INTEGER AS bin
        FROM v, e
    ),
    grid AS (SELECT g.exp_group, b.bin::INTEGER AS bin, e.lo, e.hi, e.bins
             FROM (SELECT DISTINCT exp_group FROM v) g, e, range(0, (SELECT bins FROM e)) b(bin))
    SELECT grid.exp_group, grid.bin, grid.lo + grid.bin * ((grid.hi - grid.lo) / grid.bins) AS lower,
           grid.lo + (grid.bin + 1) * ((grid.hi - grid.lo) / grid.bins) AS upper,
           coalesce(c.n, 0)::BIGINT AS count
    FROM grid LEFT JOIN (SELECT exp_group, bin, count(*) AS n FROM binned GROUP BY 1, 2) c
      ON grid.exp_group = c.exp_group AND grid.bin = c.bin"""


CTR_HISTOGRAM = _histogram("CASE WHEN hi > lo THEN 50 ELSE 1 END")

CTR_HISTOGRAM_AUTO = _histogram(
    """CASE WHEN hi > lo THEN greatest(1, ceil((hi - lo) / (CASE WHEN q75 - q25 > 0
        THEN least((hi - lo) / (log2(n) + 1), 2 * (q75 - q25) / pow(n, 1.0 / 3))
        ELSE (hi - lo) / (log2(n) + 1) END)))::INTEGER ELSE 1 END"""
)


# Tail probabilities by Simpson's rule on the substitution x = a / u, u in (0, 1],
# which turns the infinite tail into a finite, smooth integral.
def _simpson(density: str, steps: int) -> str:
    """Simpson's rule for the integral over u in (0, 1] of ``density`` (written in {u})."""
    f = density.replace("{u}", f"(i / {steps}::DOUBLE)")
    weights = f"(CASE WHEN i = {steps} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)"
    return f"(list_sum(list_transform(range(1, {steps} + 1), lambda i: {weights} * {f})) / (3.0 * {steps}))"


def _t_tail(t: str, df: str, steps: int = 20000) -> str:
    density = (
        f"exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2)) / sqrt({df} * pi()) "
        f"* pow(1 + pow(abs({t}) / {{u}}, 2) / {df}, -({df} + 1) / 2) * abs({t}) / ({{u}} * {{u}})"
    )
    # Near 0 the tail is nearly everything, and with few degrees of freedom it is long: there the middle is integrated.
    scale = f"exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2)) / sqrt({df} * pi())"
    middle = f"({_simpson(f'pow(1 + pow({t} * {{u}}, 2) / {df}, -({df} + 1) / 2)', steps)} + 1 / (3.0 * {steps}))"
    return (
        f"CASE WHEN abs({t}) < 1 OR {df} < 10 THEN 1 - 2 * abs({t}) * {scale} * {middle} "
        f"ELSE least(1.0, 2 * {_simpson(density, steps)}) END"
    )


def _normal_tail(z: str, steps: int = 20000) -> str:
    density = f"exp(-pow({z} / {{u}}, 2) / 2) / sqrt(2 * pi()) * {z} / ({{u}} * {{u}})"
    # As in the t-test, the middle is integrated where the tail is nearly everything.
    middle = f"({_simpson(f'exp(-pow({z} * {{u}}, 2) / 2)', steps)} + 1 / (3.0 * {steps}))"
    return (
        f"CASE WHEN {z} <= 0 THEN 1.0 WHEN {z} < 1 THEN 1 - 2 * {z} * {middle} / sqrt(2 * pi()) "
        f"ELSE least(1.0, 2 * {_simpson(density, steps)}) END"
    )


WELCH_TTEST = f"""
WITH u AS ({_units(_AB_WINDOW, '1, 2')}),
s AS (
    SELECT count(ctr) FILTER (exp_group = 1) AS n_a, avg(ctr) FILTER (exp_group = 1) AS mean_a,
           var_samp(ctr) FILTER (exp_group = 1) AS var_a,
           count(ctr) FILTER (exp_group = 2) AS n_b, avg(ctr) FILTER (exp_group = 2) AS mean_b,
           var_samp(ctr) FILTER (exp_group = 2) AS var_b
    FROM u
),
t AS (
    SELECT *, (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) AS t,
           pow(var_a / n_a + var_b / n_b, 2)
             / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) AS df
    FROM s
)
SELECT n_a, n_b, mean_a, mean_b, t, df, {_t_tail('t', 'df')} AS pvalue FROM t
"""

MANN_WHITNEY_TEST = f"""
WITH u AS (SELECT exp_group, ctr FROM ({_units(_AB_WINDOW, '1, 2')}) x WHERE ctr IS NOT NULL),
r AS (SELECT exp_group, rank() OVER (ORDER BY ctr) + (count(*) OVER (PARTITION BY ctr) - 1) / 2.0 AS rnk FROM u),
ties AS (SELECT sum(pow(k, 3) - k) AS tie FROM (SELECT count(*)::DOUBLE AS k FROM u GROUP BY ctr) t),
s AS (
    SELECT count(*) FILTER (exp_group = 1)::DOUBLE AS na, count(*) FILTER (exp_group = 2)::DOUBLE AS nb,
           sum(rnk) FILTER (exp_group = 1) AS ra
    FROM r
),
z AS (
    SELECT na, nb, ra - na * (na + 1) / 2 AS u,
           sqrt(na * nb / 12 * (na + nb + 1 - (SELECT tie FROM ties) / ((na + nb) * (na + nb - 1)))) AS sigma
    FROM s
),
zz AS (SELECT *, (abs(u - na * nb / 2) - 0.5) / sigma AS z FROM z)
SELECT na::BIGINT AS n_a, nb::BIGINT AS n_b, u, z, {_normal_tail('z')} AS pvalue FROM zz
"""

def _welch_by(values: str, keys: str, a: str, b: str) -> str:
    """Welch's test per ``keys`` over rows (keys..., arm, v) of ``values``."""
    ok = "n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0)"
    return f"""
    WITH v AS ({values}),
    s AS (
        SELECT {keys}, count(v) FILTER (arm = {a}) AS n_a, avg(v) FILTER (arm = {a}) AS mean_a,
               var_samp(v) FILTER (arm = {a}) AS var_a, count(v) FILTER (arm = {b}) AS n_b,
               avg(v) FILTER (arm = {b}) AS mean_b, var_samp(v) FILTER (arm = {b}) AS var_b
        FROM v GROUP BY {keys}
    ),
    t AS (
        SELECT *, CASE WHEN {ok} THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
               CASE WHEN {ok} THEN pow(var_a / n_a + var_b / n_b, 2)
                    / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1)) END AS df
        FROM s
    )
    SELECT {keys}, n_a, n_b, t, CASE WHEN t IS NOT NULL THEN {_t_tail('t', 'df')} END AS pvalue FROM t"""


def _mann_whitney_by(values: str, keys: str, a: str, b: str) -> str:
    """Rank-sum test per ``keys`` over rows (keys..., arm, v) of ``values``."""
    using = ", ".join(k.strip() for k in keys.split(","))
    return f"""
    WITH v AS (SELECT * FROM ({values}) x WHERE v IS NOT NULL AND arm IN ({a}, {b})),
    r AS (
        SELECT {keys}, arm,
               rank() OVER (PARTITION BY {keys} ORDER BY v) + (count(*) OVER (PARTITION BY {keys}, v) - 1) / 2.0 AS rnk
        FROM v
    ),
    ties AS (
        SELECT {keys}, sum(pow(tie_size, 3) - tie_size) AS tie
        FROM (SELECT {keys}, count(*)::DOUBLE AS tie_size FROM v GROUP BY {keys}, v) c GROUP BY {keys}
    ),
    s AS (
        SELECT {keys}, count(*) FILTER (arm = {a})::DOUBLE AS na, count(*) FILTER (arm = {b})::DOUBLE AS nb,
               sum(rnk) FILTER (arm = {a}) AS ra
        FROM r GROUP BY {keys}
    ),
    z AS (
        SELECT s.*, ra - na * (na + 1) / 2 AS u0,
               CASE WHEN na > 0 AND nb > 0
                    THEN sqrt(na * nb / 12 * (na + nb + 1 - ties.tie / ((na + nb) * (na + nb - 1)))) END AS sigma
        FROM s JOIN ties USING ({using})
    ),
    zz AS (SELECT *, CASE WHEN sigma > 0 THEN (abs(u0 - na * nb / 2) - 0.5) / sigma END AS z FROM z)
    SELECT {keys}, na::BIGINT AS n_a, nb::BIGINT AS n_b, CASE WHEN sigma > 0 THEN u0 END AS u, z,
           CASE WHEN z IS NOT NULL THEN {_normal_tail('z')} END AS pvalue
    FROM zz"""


_BUCKET_VALUES = f"SELECT 1 AS k, exp_group AS arm, bucket_ctr AS v FROM ({BUCKET_CTR}) b"

BUCKETED_TESTS = f"""
SELECT 'welch' AS test, n_a, n_b, t AS statistic, pvalue FROM ({_welch_by(_BUCKET_VALUES, 'k', '1', '2')}) w
UNION ALL
SELECT 'mann_whitney', n_a, n_b, u, pvalue FROM ({_mann_whitney_by(_BUCKET_VALUES, 'k', '1', '2')}) m
"""

_PAIRED = f"""
WITH u AS ({_units(_AB_WINDOW, '0, 1, 2, 3')}),
p AS (SELECT * FROM (VALUES (0, 3), (1, 2)) p(control_group, treatment_group)),
paired AS (
    SELECT p.control_group, p.treatment_group,
           CASE WHEN u.exp_group = p.control_group THEN 'control' ELSE 'treatment' END AS arm,
           u.likes, u.views, u.ctr
    FROM u JOIN p ON u.exp_group = p.control_group OR u.exp_group = p.treatment_group
),
g AS (
    SELECT control_group, treatment_group, sum(likes)::DOUBLE / nullif(sum(views), 0) AS gc
    FROM paired WHERE arm = 'control' GROUP BY 1, 2
)
SELECT paired.*, likes - g.gc * views AS lin FROM paired JOIN g USING (control_group, treatment_group)"""

LINEARIZATION_REPORT = f"""
SELECT control_group, treatment_group, 'ctr' AS metric, n_a AS n_control, n_b AS n_treatment, t, pvalue
FROM ({_welch_by(f"SELECT control_group, treatment_group, arm, ctr AS v FROM ({_PAIRED}) x",
                 'control_group, treatment_group', "'control'", "'treatment'")}) c
UNION ALL
SELECT control_group, treatment_group, 'linearized_likes', n_a, n_b, t, pvalue
FROM ({_welch_by(f"SELECT control_group, treatment_group, arm, lin AS v FROM ({_PAIRED}) x",
                 'control_group, treatment_group', "'control'", "'treatment'")}) l
"""

_PLAN_VALUES = f"""
WITH u AS ({PLAN_UNITS}),
g AS (
    SELECT exp_id, role, sum(likes)::DOUBLE / nullif(sum(views), 0) AS g FROM u GROUP BY 1, 2
)
SELECT u.exp_id, u.role AS arm, u.ctr, (u.likes + 5 * g.g) / (u.views + 5) AS smoothed,
       u.likes - gc.g * u.views AS lin
FROM u JOIN g ON u.exp_id = g.exp_id AND u.role = g.role
LEFT JOIN g AS gc ON u.exp_id = gc.exp_id AND gc.role = 'control'"""


def _plan_test(column: str, method: str, test: str) -> str:
    values = f"SELECT exp_id, arm, {column} AS v FROM ({_PLAN_VALUES}) x"
    if test == "welch":
        body, stat = _welch_by(values, "exp_id", "'control'", "'treatment'"), "t"
    else:
        body, stat = _mann_whitney_by(values, "exp_id", "'control'", "'treatment'"), "u"
    return f"SELECT exp_id, '{method}' AS method, n_a, n_b, {stat} AS statistic, pvalue FROM ({body}) r"


EXPERIMENT_SCORECARD = f"""
WITH results AS (
    {_plan_test('ctr', 'welch', 'welch')}
    UNION ALL {_plan_test('ctr', 'mann_whitney', 'mw')}
    UNION ALL {_plan_test('smoothed', 'smoothed_welch', 'welch')}
    UNION ALL {_plan_test('lin', 'linearized_welch', 'welch')}
),
pooled AS (
    SELECT exp_id,
           sum(likes) FILTER (role = 'control')::DOUBLE / nullif(sum(views) FILTER (role = 'control'), 0) AS control_ctr,
           sum(likes) FILTER (role = 'treatment')::DOUBLE / nullif(sum(views) FILTER (role = 'treatment'), 0) AS treatment_ctr
    FROM ({PLAN_UNITS}) u GROUP BY 1
),
grid AS (
    SELECT exp_id, m.method FROM experiment_plans,
         (VALUES ('welch'), ('mann_whitney'), ('smoothed_welch'), ('linearized_welch')) m(method)
)
SELECT grid.exp_id, grid.method, coalesce(r.n_a, 0)::BIGINT AS n_control, coalesce(r.n_b, 0)::BIGINT AS n_treatment,
       r.statistic, r.pvalue, p.control_ctr, p.treatment_ctr
FROM grid LEFT JOIN results r ON grid.exp_id = r.exp_id AND grid.method = r.method
LEFT JOIN pooled p ON grid.exp_id = p.exp_id
"""


_PLAN_BUCKET_VALUES = f"""
SELECT exp_id, role AS arm, sum(likes)::DOUBLE / nullif(sum(views), 0) AS v
FROM ({PLAN_UNITS}) u GROUP BY exp_id, role, {_BUCKET}"""

PLAN_BUCKETED_TESTS = f"""
WITH results AS (
    SELECT exp_id, 'welch' AS test, n_a, n_b, t AS statistic, pvalue
    FROM ({_welch_by(_PLAN_BUCKET_VALUES, 'exp_id', "'control'", "'treatment'")}) w
    UNION ALL
    SELECT exp_id, 'mann_whitney', n_a, n_b, u, pvalue
    FROM ({_mann_whitney_by(_PLAN_BUCKET_VALUES, 'exp_id', "'control'", "'treatment'")}) m
),
grid AS (SELECT exp_id, t.test FROM experiment_plans, (VALUES ('welch'), ('mann_whitney')) t(test))
SELECT grid.exp_id, grid.test, coalesce(r.n_a, 0)::BIGINT AS n_control, coalesce(r.n_b, 0)::BIGINT AS n_treatment,
       r.statistic, r.pvalue
FROM grid LEFT JOIN results r ON grid.exp_id = r.exp_id AND grid.test = r.test
"""

# A segment is labelled '=value', or '' without a value.
_SEGMENT_UNITS = "\nUNION ALL\n".join(
    f"""SELECT exp_id, role AS arm, '{d}' AS dimension, coalesce('=' || {d}::VARCHAR, '') AS label, user_id,
       count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
       count_if(action = 'like')::DOUBLE / nullif(count_if(action = 'view'), 0) AS v
FROM planned GROUP BY ALL"""
    for d in ("os", "gender", "age", "country", "city", "source")
)
_SEGMENT_KEYS = "exp_id, dimension, label"

EXPERIMENT_SEGMENT_EFFECTS = f"""
WITH planned AS (
    SELECT p.exp_id, r.role, f.* FROM experiment_plans p, (VALUES ('control'), ('treatment')) r(role), feed_actions f
    WHERE f.exp_group = CASE r.role WHEN 'control' THEN p.control_group ELSE p.treatment_group END
      AND {_date('f.time')} BETWEEN p.start_date AND p.end_date
),
units AS ({_SEGMENT_UNITS}),
pooled AS (
    SELECT {_SEGMENT_KEYS},
           (sum(likes) FILTER (arm = 'control'))::DOUBLE / nullif(sum(views) FILTER (arm = 'control'), 0) AS control_ctr,
           (sum(likes) FILTER (arm = 'treatment'))::DOUBLE / nullif(sum(views) FILTER (arm = 'treatment'), 0) AS treatment_ctr
    FROM units GROUP BY {_SEGMENT_KEYS}
)
SELECT p.exp_id, p.dimension, CASE WHEN p.label <> '' THEN substr(p.label, 2) END AS segment,
       w.n_a AS n_control, w.n_b AS n_treatment, p.control_ctr, p.treatment_ctr,
       w.pvalue AS welch_pvalue, m.pvalue AS rank_pvalue
FROM pooled p
JOIN ({_welch_by('SELECT * FROM units', _SEGMENT_KEYS, "'control'", "'treatment'")}) w USING ({_SEGMENT_KEYS})
LEFT JOIN ({_mann_whitney_by('SELECT * FROM units', _SEGMENT_KEYS, "'control'", "'treatment'")}) m USING ({_SEGMENT_KEYS})
"""

_RESPLIT_UNITS = """
SELECT user_id, count_if(action = 'like')::DOUBLE / nullif(count_if(action = 'view'), 0) AS v
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2026-03-22 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-29 00:00:00+00' GROUP BY user_id"""
_RESPLIT_HALVES = f"""
SELECT s.salt::INTEGER AS salt, u.v,
       (CAST('0x' || substr(md5((s.salt // 64) || ':' || u.user_id), 1, 16) AS UBIGINT) >> (s.salt % 64)::UBIGINT) % 2 AS arm
FROM ({_RESPLIT_UNITS}) u, range(1, 1001) s(salt)"""

RESPLIT_SALT_CHECK = f"""
SELECT salt, n.users_a, n.users_b, w.t, w.pvalue
FROM (SELECT salt, count_if(arm = 0)::BIGINT AS users_a, count_if(arm = 1)::BIGINT AS users_b FROM ({_RESPLIT_HALVES}) h GROUP BY salt) n
JOIN ({_welch_by(_RESPLIT_HALVES, 'salt', '0', '1')}) w USING (salt)
"""

EXPERIMENT_CUPED = f"""
WITH units AS (SELECT exp_id, role AS arm, user_id, ctr AS y FROM ({PLAN_UNITS}) u WHERE ctr IS NOT NULL),
before AS (
    SELECT p.exp_id, f.user_id, count_if(f.action = 'like')::DOUBLE / nullif(count_if(f.action = 'view'), 0) AS x
    FROM experiment_plans p JOIN feed_actions f
      ON {_date('f.time')} >= p.start_date - 7 AND {_date('f.time')} < p.start_date
    GROUP BY 1, 2
),
filled AS (
    SELECT u.*, b.x IS NOT NULL AS found, coalesce(b.x, avg(b.x) OVER (PARTITION BY u.exp_id)) AS x
    FROM units u LEFT JOIN before b ON b.exp_id = u.exp_id AND b.user_id = u.user_id
),
slope AS (
    SELECT exp_id, count_if(found)::BIGINT AS matched, avg(x) AS mx, var_samp(y) AS vy,
           CASE WHEN max(x) > min(x) THEN covar_samp(x, y) / var_samp(x) ELSE 0 END AS theta
    FROM filled GROUP BY 1
),
adjusted AS (
    SELECT f.exp_id, f.arm, CASE WHEN s.mx IS NULL THEN f.y ELSE f.y - s.theta * (f.x - s.mx) END AS v
    FROM filled f JOIN slope s USING (exp_id)
),
means AS (
    SELECT exp_id, avg(v) FILTER (arm = 'control') AS control_mean, avg(v) FILTER (arm = 'treatment') AS treatment_mean,
           var_samp(v) AS va
    FROM adjusted GROUP BY 1
)
SELECT p.exp_id, coalesce(w.n_a, 0)::BIGINT AS n_control, coalesce(w.n_b, 0)::BIGINT AS n_treatment,
       coalesce(s.matched, 0)::BIGINT AS matched, s.theta, m.control_mean, m.treatment_mean, w.t, w.pvalue,
       m.va / nullif(s.vy, 0) AS variance_ratio
FROM experiment_plans p LEFT JOIN slope s USING (exp_id) LEFT JOIN means m USING (exp_id)
LEFT JOIN ({_welch_by('SELECT * FROM adjusted', 'exp_id', "'control'", "'treatment'")}) w USING (exp_id)
"""

_GUARDRAILS = ["views", "likes", "messages_sent", "active_days"]

EXPERIMENT_GUARDRAILS = f"""
WITH arms AS (
    SELECT exp_id, 'control' AS arm, control_group AS exp_group, start_date, end_date FROM experiment_plans
    UNION ALL
    SELECT exp_id, 'treatment', treatment_group, start_date, end_date FROM experiment_plans
),
logged AS (
    SELECT exp_group, user_id, {_date('time')} AS day, (action = 'view')::INT AS seen, (action = 'like')::INT AS liked, 0 AS sent
    FROM feed_actions
    UNION ALL
    SELECT exp_group, user_id, {_date('time')}, 0, 0, (receiver_id IS NOT NULL)::INT FROM message_actions
),
units AS (
    SELECT a.exp_id, a.arm, l.user_id, sum(seen) AS views, sum(liked) AS likes, sum(sent) AS messages_sent,
           count(DISTINCT day) AS active_days
    FROM arms a JOIN logged l ON l.exp_group = a.exp_group AND l.day BETWEEN a.start_date AND a.end_date GROUP BY 1, 2, 3
),
values_of AS ({" UNION ALL ".join(f"SELECT exp_id, arm, '{m}' AS metric, {m}::DOUBLE AS v FROM units" for m in _GUARDRAILS)}),
means AS (
    SELECT exp_id, metric, avg(v) FILTER (arm = 'control') AS control_mean, avg(v) FILTER (arm = 'treatment') AS treatment_mean
    FROM values_of GROUP BY 1, 2
)
SELECT p.exp_id, k.metric, coalesce(w.n_a, 0)::BIGINT AS n_control, coalesce(w.n_b, 0)::BIGINT AS n_treatment,
       m.control_mean, m.treatment_mean, m.treatment_mean / nullif(m.control_mean, 0) - 1 AS lift, w.t, w.pvalue
FROM experiment_plans p CROSS JOIN (SELECT unnest({_GUARDRAILS}) AS metric) k
LEFT JOIN means m ON m.exp_id = p.exp_id AND m.metric = k.metric
LEFT JOIN ({_welch_by('SELECT * FROM values_of', 'exp_id, metric', "'control'", "'treatment'")}) w
       ON w.exp_id = p.exp_id AND w.metric = k.metric
"""

RETENTION_COHORTS = f"""
WITH active AS (SELECT DISTINCT source, user_id, {_date('time')} AS day FROM feed_actions),
members AS (SELECT source, user_id, min(day) AS cohort_date FROM active GROUP BY 1, 2),
cohorts AS (SELECT source, cohort_date, count(*) AS cohort_users FROM members GROUP BY 1, 2),
days AS (
    SELECT c.*, unnest(range(0, ((SELECT max(day) FROM active) - cohort_date) + 1)) AS day_number FROM cohorts c
),
seen AS (SELECT source, cohort_date, day - cohort_date AS day_number, count(*) AS n FROM active JOIN members USING (source, user_id) GROUP BY 1, 2, 3)
SELECT cohort_date, source, day_number::INTEGER AS day_number, cohort_users, coalesce(n, 0)::BIGINT AS active_users,
       coalesce(n, 0) / cohort_users::DOUBLE AS retention
FROM days LEFT JOIN seen USING (source, cohort_date, day_number)
"""

METRIC_ROLLUPS = "\nUNION ALL\n".join(f"""
SELECT {seconds} AS every_seconds, ts, users_feed, likes, views, likes::DOUBLE / nullif(views, 0) AS ctr,
       users_msg, messages_sent, messages
FROM ({_feed_buckets(seconds)}) f
FULL JOIN (SELECT * FROM ({_message_buckets(seconds)}) b
           JOIN (SELECT {_bucket(seconds)} AS ts, count(*) AS messages FROM message_actions GROUP BY 1) r USING (ts)) m USING (ts)"""
    for seconds in (900, 3600, 86400))

CUBE_MISSING_DAYS = f"""
SELECT * FROM ({DIMENSION_SLICES}) s
WHERE event_date < DATE '2026-03-29' AND event_date NOT IN (SELECT event_date FROM activity_cube)
"""

CUBE_AUDIT = f"""
WITH expected AS ({DIMENSION_SLICES}),
slices AS (
    SELECT s.event_date, s.dimension, s.dimension_value, count(*) AS copies, bool_and(e.event_date IS NOT NULL) AS due,
           bool_and((s.views, s.likes, s.messages_received, s.messages_sent, s.users_sent, s.users_received)
                  = (e.views, e.likes, e.messages_received, e.messages_sent, e.users_sent, e.users_received)) AS same
    FROM activity_cube s LEFT JOIN expected e ON s.event_date = e.event_date AND s.dimension = e.dimension
         AND s.dimension_value IS NOT DISTINCT FROM e.dimension_value
    GROUP BY 1, 2, 3
),
kept AS (
    SELECT event_date, count_if(due AND same) AS correct, count_if(due AND NOT same) AS stale,
           count_if(NOT due) AS unfounded, sum(copies - 1) AS repeated FROM slices GROUP BY 1
),
days AS (SELECT {_date('time')} AS event_date FROM feed_actions UNION SELECT {_date('time')} FROM message_actions),
due AS (SELECT event_date, count(*) AS expected FROM expected GROUP BY 1)
SELECT event_date, coalesce(expected, 0)::BIGINT AS expected, coalesce(correct, 0)::BIGINT AS correct,
       coalesce(stale, 0)::BIGINT AS stale,
       (coalesce(expected, 0) - coalesce(correct, 0) - coalesce(stale, 0))::BIGINT AS missing,
       coalesce(unfounded, 0)::BIGINT AS unfounded, coalesce(repeated, 0)::BIGINT AS repeated
FROM days LEFT JOIN due USING (event_date) LEFT JOIN kept USING (event_date) WHERE event_date IS NOT NULL
"""

# Received before 11:00 UTC on the day after the event.
_IN_TIME = "WHERE epoch_us(received_at) < (epoch_us(time) // 86400000000 + 1) * 86400000000 + 39600000000"

REPORT_RESTATEMENT = f"""
SELECT f.date, f.metric, r.value AS reported, f.value AS final, f.value / nullif(r.value, 0) - 1 AS restatement
FROM ({_long(_daily(), 'date', _DAILY_METRICS)}) f
LEFT JOIN ({_long(_daily(_IN_TIME), 'date', _DAILY_METRICS)}) r ON f.date = r.date AND f.metric = r.metric
"""


# Outbox, ingestion and streams --------------------------------------------------

NOTIFICATION_OUTBOX_MERGE = f"""
WITH report AS ({FULL_DAILY_REPORT}),
alerts AS ({METRIC_ALERTS}),
candidates AS (
    SELECT 'report|2026-03-28|full' AS message_key, 'report' AS kind WHERE EXISTS (SELECT 1 FROM report)
    UNION ALL
    SELECT 'alert|' || strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M') || '|' || metric, 'alert' FROM alerts
)
SELECT DISTINCT message_key, kind FROM candidates
WHERE message_key NOT IN (SELECT message_key FROM sent_notifications)
"""

_FEED_COLUMNS = "user_id, post_id, action, time, received_at, gender, age, country, city, os, source, exp_group"
_MESSAGE_COLUMNS = "user_id, receiver_id, time, received_at, gender, age, country, city, os, source, exp_group"

INGEST_FEED_ACTIONS = f"""
SELECT {_FEED_COLUMNS}, {_date('time')} AS event_date FROM feed_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL AND action IN ('view', 'like')
"""

INGEST_MESSAGE_ACTIONS = f"""
SELECT {_MESSAGE_COLUMNS}, {_date('time')} AS event_date FROM message_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL
"""

# Eligible rows reached the log within 15 minutes of their event time; a window is
# final once its end is at or before the latest event time minus those 15 minutes.
_ELIGIBLE = "time IS NOT NULL AND epoch_us(received_at) - epoch_us(time) <= 900000000"
_CUTOFF = """(SELECT max(t) - INTERVAL 15 MINUTE FROM (
    SELECT time AS t FROM feed_actions UNION ALL SELECT time FROM message_actions))"""
_STREAM_WIDE = f"""
SELECT * FROM ({_interval_wide(900, _ELIGIBLE)}) w
WHERE ts + INTERVAL 15 MINUTE <= {_CUTOFF}"""

STREAM_INTERVAL_METRICS = f"""
SELECT ts, users_feed, users_msg, likes, views, ctr, messages_sent FROM ({_STREAM_WIDE}) s
"""

STREAM_ALERTS = f"""
SELECT ts, metric, value, up_band, low_band
FROM ({_judged(_long(_STREAM_WIDE, 'ts', _ALERT_METRICS))}) j WHERE is_alert
"""


def statements() -> dict[str, str]:
    """Reference statement per job name."""
    return {
        "alert_drivers": ALERT_DRIVERS,
        "experiment_cuped": EXPERIMENT_CUPED,
        "experiment_guardrails": EXPERIMENT_GUARDRAILS,
        "retention_cohorts": RETENTION_COHORTS,
        "metric_rollups": METRIC_ROLLUPS,
        "interval_feed_metrics": INTERVAL_FEED_METRICS,
        "interval_message_metrics": INTERVAL_MESSAGE_METRICS,
        "interval_metrics": INTERVAL_METRICS,
        "step_change": STEP_CHANGE,
        "iqr_band": IQR_BAND,
        "alert_backtest": ALERT_BACKTEST,
        "hourly_alert_backtest": HOURLY_ALERT_BACKTEST,
        "segment_metric_alerts": SEGMENT_METRIC_ALERTS,
        "metric_alerts": METRIC_ALERTS,
        "metric_alerts_open_bucket": METRIC_ALERTS_OPEN_BUCKET,
        "alert_chart_series": ALERT_CHART_SERIES,
        "daily_feed_metrics": DAILY_FEED_METRICS,
        "daily_message_metrics": DAILY_MESSAGE_METRICS,
        "daily_metrics": DAILY_METRICS,
        "daily_metrics_long": DAILY_METRICS_LONG,
        "daily_baseline_changes": DAILY_BASELINE_CHANGES,
        "latest_metric_values": LATEST_METRIC_VALUES,
        "daily_metrics_by_group": DAILY_METRICS_BY_GROUP,
        "full_report_csv": FULL_REPORT_CSV,
        "full_daily_report": FULL_DAILY_REPORT,
        "feed_daily_report": FEED_DAILY_REPORT,
        "report_chart_series": REPORT_CHART_SERIES,
        "user_profiles": USER_PROFILES,
        "user_feed_activity": USER_FEED_ACTIVITY_ALL,
        "sender_stats": SENDER_STATS_ALL,
        "receiver_stats": RECEIVER_STATS_ALL,
        "user_message_activity": USER_MESSAGE_ACTIVITY,
        "profiled_message_activity": PROFILED_MESSAGE_ACTIVITY,
        "user_day_activity": USER_DAY_ACTIVITY,
        "dimension_slices": DIMENSION_SLICES,
        "daily_cube_etl": DAILY_CUBE_ETL,
        "cube_backfill_merge": CUBE_BACKFILL_MERGE,
        "user_ctr": USER_CTR,
        "group_sizes": GROUP_SIZES,
        "pooled_ctr": POOLED_CTR,
        "smoothed_ctr": SMOOTHED_CTR,
        "linearized_likes": LINEARIZED_LIKES,
        "plan_units": PLAN_UNITS,
        "bucket_ctr": BUCKET_CTR,
        "ctr_histogram": CTR_HISTOGRAM,
        "ctr_histogram_auto": CTR_HISTOGRAM_AUTO,
        "welch_ttest": WELCH_TTEST,
        "mann_whitney_test": MANN_WHITNEY_TEST,
        "bucketed_tests": BUCKETED_TESTS,
        "linearization_report": LINEARIZATION_REPORT,
        "experiment_scorecard": EXPERIMENT_SCORECARD,
        "experiment_segment_effects": EXPERIMENT_SEGMENT_EFFECTS,
        "resplit_salt_check": RESPLIT_SALT_CHECK,
        "cube_missing_days": CUBE_MISSING_DAYS,
        "cube_audit": CUBE_AUDIT,
        "report_restatement": REPORT_RESTATEMENT,
        "alert_messages": ALERT_MESSAGES,
        "plan_bucketed_tests": PLAN_BUCKETED_TESTS,
        "notification_outbox_merge": NOTIFICATION_OUTBOX_MERGE,
        "ingest_feed_actions": INGEST_FEED_ACTIONS,
        "ingest_message_actions": INGEST_MESSAGE_ACTIONS,
        "stream_ingest_feed": INGEST_FEED_ACTIONS,
        "stream_interval_metrics": STREAM_INTERVAL_METRICS,
        "stream_alerts": STREAM_ALERTS,
    }
