"""Reference SQL (DuckDB dialect) for the funnel jobs; it builds the joined funnel table."""

FUNNEL_CTE = """
s AS (SELECT DISTINCT user_id, step, step_time FROM funnel_steps),
v AS (SELECT user_id, step_time AS visit_time FROM s WHERE step = 'visit'),
c AS (SELECT user_id, step_time AS cart_time FROM s WHERE step = 'cart'),
k AS (SELECT user_id, step_time AS checkout_time FROM s WHERE step = 'checkout'),
p AS (SELECT user_id, step_time AS purchase_time FROM s WHERE step = 'purchase'),
funnel AS (
  SELECT v.user_id, v.visit_time, c.cart_time, k.checkout_time, p.purchase_time
  FROM v LEFT JOIN c ON c.user_id = v.user_id
         LEFT JOIN k ON k.user_id = v.user_id
         LEFT JOIN p ON p.user_id = v.user_id
)"""

FUNNEL_TABLE = f"WITH {FUNNEL_CTE} SELECT * FROM funnel"


def _pair(a: str, b: str, ta: str, tb: str) -> str:
    return f"""SELECT '{a}' AS from_step, '{b}' AS to_step,
  CAST(count(*) AS BIGINT) AS from_rows,
  CAST(count(*) FILTER (WHERE {tb}.user_id IS NULL) AS BIGINT) AS lost_rows,
  round(100.0::DOUBLE * count(*) FILTER (WHERE {tb}.user_id IS NULL) / count(*), 2) AS pct_rows,
  CAST(count(DISTINCT {ta}.user_id) AS BIGINT) AS from_users,
  CAST(count(DISTINCT {ta}.user_id) FILTER (WHERE {tb}.user_id IS NULL) AS BIGINT) AS lost_users,
  round(100.0::DOUBLE * count(DISTINCT {ta}.user_id) FILTER (WHERE {tb}.user_id IS NULL)
        / count(DISTINCT {ta}.user_id), 2) AS pct_users
FROM {ta} LEFT JOIN {tb} ON {ta}.user_id = {tb}.user_id"""


FUNNEL_DROPOFF = (f"WITH {FUNNEL_CTE}\n" + _pair("visit", "cart", "v", "c") + "\nUNION ALL\n"
                  + _pair("cart", "checkout", "c", "k") + "\nUNION ALL\n"
                  + _pair("checkout", "purchase", "k", "p"))

TIME_TO_PURCHASE = f"""WITH {FUNNEL_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows,
       avg(date_diff('microsecond', visit_time, purchase_time) / 1000000.0::DOUBLE) AS mean_seconds
FROM funnel WHERE visit_time IS NOT NULL AND purchase_time IS NOT NULL"""

DAILY_FUNNEL_CONVERSION = """WITH s AS (SELECT DISTINCT user_id, step, step_time FROM funnel_steps),
visits AS (SELECT DISTINCT user_id, CAST(step_time AS DATE) AS visit_date FROM s WHERE step = 'visit'),
later AS (
  SELECT user_id, bool_or(step = 'cart') AS carted, bool_or(step = 'checkout') AS checked_out,
         bool_or(step = 'purchase') AS purchased
  FROM s WHERE step IN ('cart', 'checkout', 'purchase') GROUP BY user_id
)
SELECT visit_date, CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE carted) AS BIGINT) AS carted,
       CAST(count(*) FILTER (WHERE checked_out) AS BIGINT) AS checked_out,
       CAST(count(*) FILTER (WHERE purchased) AS BIGINT) AS purchased,
       (count(*) FILTER (WHERE purchased))::DOUBLE / count(*) AS purchase_rate
FROM visits LEFT JOIN later USING (user_id) GROUP BY visit_date"""

STREAM_FUNNEL_PROGRESS = """WITH s AS (SELECT DISTINCT user_id, step, step_time FROM funnel_steps)
SELECT user_id, min(step_time) FILTER (WHERE step = 'visit') AS first_visit,
  CASE max(CASE step WHEN 'visit' THEN 1 WHEN 'cart' THEN 2 WHEN 'checkout' THEN 3 WHEN 'purchase' THEN 4 END)
    WHEN 1 THEN 'visit' WHEN 2 THEN 'cart' WHEN 3 THEN 'checkout' WHEN 4 THEN 'purchase' END AS furthest_step,
  CAST(count(*) FILTER (WHERE step = 'purchase') AS BIGINT) AS purchases
FROM s GROUP BY user_id HAVING bool_or(step = 'visit')"""

REPEAT_BUYER_SHARE = """WITH buys AS (
  SELECT DISTINCT user_id, CAST(step_time AS DATE) AS purchase_date
  FROM (SELECT DISTINCT user_id, step, step_time FROM funnel_steps) WHERE step = 'purchase'
),
firsts AS (SELECT user_id, min(purchase_date) AS first_date FROM buys GROUP BY user_id)
SELECT purchase_date, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE first_date < purchase_date) AS BIGINT) AS repeat_buyers,
       (count(*) FILTER (WHERE first_date < purchase_date))::DOUBLE / count(*) AS repeat_share
FROM buys JOIN firsts USING (user_id) GROUP BY purchase_date"""

FUNNEL_STEP_TIMING = """WITH s AS (SELECT DISTINCT user_id, step, step_time FROM funnel_steps),
firsts AS (
  SELECT user_id, min(step_time) FILTER (WHERE step = 'visit') AS visit,
         min(step_time) FILTER (WHERE step = 'cart') AS cart,
         min(step_time) FILTER (WHERE step = 'checkout') AS checkout,
         min(step_time) FILTER (WHERE step = 'purchase') AS purchase
  FROM s GROUP BY user_id
),
pairs AS (
  SELECT 'visit' AS from_step, 'cart' AS to_step, date_diff('second', visit, cart)::DOUBLE AS seconds FROM firsts
  UNION ALL SELECT 'cart', 'checkout', date_diff('second', cart, checkout)::DOUBLE FROM firsts
  UNION ALL SELECT 'checkout', 'purchase', date_diff('second', checkout, purchase)::DOUBLE FROM firsts
)
SELECT from_step, to_step, CAST(count(seconds) AS BIGINT) AS users,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM pairs WHERE seconds IS NOT NULL GROUP BY from_step, to_step"""
