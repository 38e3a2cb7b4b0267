"""DuckDB SQL reference queries for the jobs in ``monitoring``."""

from feedgate.plans.feeds_sql import (
    CHECKED,
    RULE_NAMES,
    SILVER,
    TYPED,
    VALID,
    count_where,
)

RULE_FAILURE_TREND = f"""
WITH daily AS (
    SELECT sender, received_at::DATE AS arrival_day, rule_name, count(*) AS total_rows,
           {count_where("list_contains(broken, rule_name)")} AS failed
    FROM (SELECT *, unnest({RULE_NAMES}) AS rule_name FROM {CHECKED}) GROUP BY ALL)
SELECT d.*, d.failed / d.total_rows AS fail_share, sum(p.failed) / sum(p.total_rows) AS prior_share,
       (d.failed >= 5 AND d.failed * sum(p.total_rows) > 3 * sum(p.failed) * d.total_rows) IS TRUE AS spike
FROM daily d LEFT JOIN daily p
ON p.sender = d.sender AND p.rule_name = d.rule_name AND d.arrival_day - p.arrival_day BETWEEN 1 AND 7
GROUP BY d.sender, d.arrival_day, d.rule_name, d.total_rows, d.failed"""

DAILY_VOLUME_ALERTS = """
WITH calendar AS (
    SELECT sender, unnest(generate_series((SELECT min(received_at)::DATE FROM order_feed),
                                          (SELECT max(received_at)::DATE FROM order_feed), INTERVAL 1 DAY))::DATE
                   AS arrival_day
    FROM (SELECT DISTINCT sender FROM order_feed)),
daily AS (
    SELECT c.*, count(row_id) AS n_rows
    FROM calendar c LEFT JOIN order_feed f ON f.sender = c.sender AND received_at::DATE = arrival_day GROUP BY ALL)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing' WHEN 2 * n_rows < usual_rows THEN 'low'
               WHEN n_rows > 2 * usual_rows THEN 'high' ELSE 'ok' END AS alert
FROM (SELECT d.*, median(p.n_rows) AS usual_rows
      FROM daily d LEFT JOIN daily p ON p.sender = d.sender AND d.arrival_day - p.arrival_day IN (7, 14, 21, 28)
      GROUP BY ALL)"""

LATE_ARRIVAL_PROFILE = f"""
WITH weeks AS (
    SELECT sender, date_trunc('week', received_at)::DATE AS week_start, count(*) AS dated_rows,
           {count_where("lag < 0")} AS early_rows, {count_where("lag > 3")} AS late_rows, list(lag ORDER BY lag) AS lags
    FROM (SELECT *, (received_at::DATE - order_date)::INTEGER AS lag FROM {TYPED}) WHERE lag IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (lags), {", ".join(f"lags[(dated_rows * {p} + 99) // 100] AS lag_p{p}" for p in (50, 95, 99))},
       lags[-1] AS lag_max
FROM weeks"""

AMOUNT_OUTLIERS = f"""
WITH finite AS MATERIALIZED (SELECT order_id, currency, amount FROM {SILVER} WHERE isfinite(amount)),
quartiles AS (
    SELECT currency, amounts[(len(amounts) + 3) // 4] AS q1, amounts[(3 * len(amounts) + 3) // 4] AS q3
    FROM (SELECT currency, list(amount ORDER BY amount) AS amounts FROM finite GROUP BY currency))
SELECT *, CASE WHEN amount > q3 THEN 'high' ELSE 'low' END AS side
FROM finite JOIN quartiles USING (currency) WHERE amount > q3 + 3 * (q3 - q1) OR amount < q1 - 3 * (q3 - q1)"""

CLIPPED_PRICE_BOUNDS = f"""
WITH RECURSIVE prices AS MATERIALIZED (
    SELECT currency, ln(unit_price) AS x FROM {VALID} WHERE isfinite(unit_price) AND unit_price > 0),
passes(currency, rounds, low, high, n, m, s) AS (
    SELECT currency, 0, min(x), max(x), count(*), avg(x), stddev_pop(x) FROM prices GROUP BY currency
    UNION ALL
    SELECT currency, rounds + 1, min(x), max(x), count(*), avg(x), stddev_pop(x)
    FROM passes JOIN prices USING (currency)
    WHERE low < high AND x BETWEEN low AND high AND abs(x - m) <= 3 * s
    GROUP BY currency, rounds, n HAVING count(*) < n)
SELECT currency, rounds, n AS kept_rows, max(n) OVER (PARTITION BY currency) - n AS discarded_rows,
       exp(m - 3 * s) AS lower_price, exp(m + 3 * s) AS upper_price
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY currency)"""

FIND_SENDER_SILENCES = """
SELECT *, (epoch_us(coalesce(silent_until, (SELECT max(received_at) FROM order_feed))) - epoch_us(silent_from)) / 36e8
          AS hours
FROM (SELECT sender, received_at AS silent_from,
             lead(received_at) OVER (PARTITION BY sender ORDER BY received_at) AS silent_until FROM order_feed)
WHERE hours > 6"""
