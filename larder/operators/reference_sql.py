"""Reference SQL (DuckDB dialect) stating what some queries return, over the raw tables as views.

Each constant is an independent statement of a query's result, written from
its definition rather than from the Spark code, and is used by the test suite
to check the Spark jobs. Money is summed as DECIMAL and ratios are rounded
half away from zero with integer arithmetic, as the jobs do.
"""

# Canonical orders: latest version per id, enums decoded, unusable rows left out.
_CANONICAL_ORDERS = """
canon_orders AS (
  SELECT id, user_id, restaurant_id, total, lower(trim(status)) AS status, created_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM food_orders)
  WHERE rn = 1
    AND lower(trim(status)) IN ('pending', 'confirmed', 'preparing', 'ready', 'delivered', 'cancelled')
    AND coalesce(lower(trim(delivery_type)), 'pickup') IN ('delivery', 'pickup', 'dine_in')
)"""

# Canonical bookings: one row per id, known statuses, booked timestamp from date plus H:M[:S] time.
_CANONICAL_BOOKINGS = """
canon_bookings AS (
  SELECT id, user_id, restaurant_id, date, party_size, table_number, status,
         CASE WHEN h < 24 AND m < 60 AND s < 60 THEN date + make_time(h, m, s) END AS booked_at
  FROM (
    SELECT *, lower(trim(status)) AS status_n,
      CAST(NULLIF(regexp_extract(time, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 1), '') AS INT) AS h,
      CAST(NULLIF(regexp_extract(time, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 2), '') AS INT) AS m,
      coalesce(CAST(NULLIF(regexp_extract(time, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 3), '') AS INT), 0) AS s
    FROM (SELECT DISTINCT ON (id) * FROM bookings ORDER BY id)
  ) b(id, user_id, restaurant_id, date, time, party_size, status_raw, notes, table_number, created_at, updated_at,
      status, h, m, s)
  WHERE status IN ('reserved', 'cancelled')
)"""


def _half_away(n: str, d: str) -> str:
    """SQL for n / d rounded half away from zero to an integer (null when d is 0 or null)."""
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL "
            f"WHEN (({n}) < 0) <> (({d}) < 0) THEN -((2 * abs({n}) + abs({d})) // (2 * abs({d}))) "
            f"ELSE (2 * abs({n}) + abs({d})) // (2 * abs({d})) END)")


MONTHLY_GROWTH_SQL = f"""
WITH {_CANONICAL_ORDERS},
m AS (
  SELECT year(created_at) AS year, month(created_at) AS month, count(*) AS orders,
         count(DISTINCT user_id) AS active_customers, sum(total) AS s
  FROM canon_orders WHERE status <> 'cancelled' AND created_at IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(round(s, 2) * 100 AS HUGEINT) AS rc, CAST(s * 100 AS HUGEINT) AS sc FROM m),
w AS (SELECT *, lag(rc) OVER (ORDER BY year, month) AS prc, lag(orders) OVER (ORDER BY year, month) AS po FROM r)
SELECT year, month, orders, active_customers, CAST(rc AS DOUBLE) / 100 AS revenue,
       CAST({_half_away('sc', 'orders')} AS DOUBLE) / 100 AS avg_ticket,
       CAST(prc AS DOUBLE) / 100 AS prev_revenue, po AS prev_orders,
       CAST({_half_away('(rc - prc) * 10000', 'prc')} AS DOUBLE) / 100 AS revenue_growth_pct,
       CAST({_half_away('(CAST(orders AS HUGEINT) - po) * 10000', 'po')} AS DOUBLE) / 100 AS orders_growth_pct
FROM w ORDER BY year, month
"""

PEAK_HOURS_SQL = f"""
WITH {_CANONICAL_ORDERS}, {_CANONICAL_BOOKINGS},
e AS (
  SELECT created_at AS ts, 0 AS r, 0 AS g, 1 AS o, total AS v
  FROM canon_orders WHERE status <> 'cancelled' AND created_at IS NOT NULL
  UNION ALL
  SELECT booked_at, 1, party_size, 0, NULL FROM canon_bookings WHERE booked_at IS NOT NULL
)
SELECT hour(ts) AS hour, dayofweek(ts) + 1 AS weekday, any_value(dayname(ts)) AS weekday_name,
       CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CAST(sum(r) AS BIGINT) AS reservations, CAST(sum(g) AS BIGINT) AS guests, CAST(sum(o) AS BIGINT) AS orders,
       coalesce(CAST(round(sum(v), 2) AS DOUBLE), 0.0) AS revenue
FROM e GROUP BY 1, 2, 4
"""

CANONICAL_USERS_SQL = """
SELECT id, email, name, lower(trim(role)) AS role, coalesce(active, true) AS active, created_at, updated_at
FROM app_users WHERE lower(trim(role)) IN ('customer', 'admin')
"""

CANONICAL_DISHES_SQL = """
SELECT id, restaurant_id, name, description, price, coalesce(available, true) AS available, prep_minutes,
       NULLIF(lower(trim(category)), '') AS category, created_at, updated_at
FROM dishes
"""

ZONE_EDGES_SQL = """
WITH known AS (
  SELECT zone_a, zone_b, km FROM zone_links
  WHERE zone_a IN (SELECT name FROM zones) AND zone_b IN (SELECT name FROM zones)
)
SELECT src, dst, CAST(min(km) AS INT) AS km FROM (
  SELECT zone_a AS src, zone_b AS dst, km FROM known UNION ALL SELECT zone_b, zone_a, km FROM known
) GROUP BY src, dst
"""

RESTAURANT_ZONES_SQL = """
SELECT r.id AS restaurant_id, r.name,
       coalesce(arg_min(z.name, z.priority), 'Harbor Row') AS zone
FROM restaurants r LEFT JOIN zones z ON contains(lower(r.address), lower(z.name))
GROUP BY r.id, r.name
"""

TABLE_AVAILABILITY_SQL = f"""
WITH {_CANONICAL_BOOKINGS},
r AS (SELECT id, coalesce(total_tables, 10) AS total_tables FROM restaurants)
SELECT b.restaurant_id, b.date, count(*) FILTER (WHERE status = 'reserved') AS active,
       list_sort(coalesce(list(DISTINCT table_number) FILTER (WHERE status = 'reserved' AND table_number IS NOT NULL),
                          [])) AS occupied_tables,
       count(*) FILTER (WHERE status = 'reserved') < any_value(r.total_tables) AS has_room
FROM canon_bookings b JOIN r ON b.restaurant_id = r.id
GROUP BY b.restaurant_id, b.date
"""

CUSTOMER_360_SQL = f"""
WITH {_CANONICAL_ORDERS}, {_CANONICAL_BOOKINGS},
u AS (SELECT id, name, email FROM app_users WHERE lower(trim(role)) = 'customer'),
known AS (SELECT id FROM app_users WHERE lower(trim(role)) IN ('customer', 'admin')),
o AS (SELECT user_id, count(*) AS orders, round(sum(total), 2) AS spend, min(created_at) AS first_order_at,
             max(created_at) AS last_order_at FROM canon_orders GROUP BY user_id),
b AS (SELECT user_id, count(*) AS bookings, count(*) FILTER (WHERE status = 'cancelled') AS cancelled_bookings
      FROM canon_bookings GROUP BY user_id),
f AS (SELECT referrer_id AS user_id, count(DISTINCT referred_id) AS referred FROM referrals
      WHERE referrer_id <> referred_id AND referred_id IN (SELECT id FROM known) GROUP BY referrer_id)
SELECT u.id AS user_id, u.name, u.email, coalesce(o.orders, 0) AS orders,
       coalesce(CAST(o.spend AS DOUBLE), 0.0) AS spend, coalesce(b.bookings, 0) AS bookings,
       coalesce(b.cancelled_bookings, 0) AS cancelled_bookings, coalesce(f.referred, 0) AS referred,
       o.first_order_at, o.last_order_at
FROM u LEFT JOIN o ON o.user_id = u.id LEFT JOIN b ON b.user_id = u.id LEFT JOIN f ON f.user_id = u.id
"""

FIND_RESTAURANTS_SQL = """
WITH r AS (
  SELECT id, name, rating,
    CASE WHEN h1 < 24 AND m1 < 60 AND s1 < 60 THEN lpad(h1::VARCHAR, 2, '0') || ':' || lpad(m1::VARCHAR, 2, '0')
         || ':' || lpad(s1::VARCHAR, 2, '0') END AS opens_at,
    CASE WHEN h2 < 24 AND m2 < 60 AND s2 < 60 THEN lpad(h2::VARCHAR, 2, '0') || ':' || lpad(m2::VARCHAR, 2, '0')
         || ':' || lpad(s2::VARCHAR, 2, '0') END AS closes_at
  FROM (
    SELECT id, name, rating,
      CAST(NULLIF(regexp_extract(opens_at, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 1), '') AS INT) AS h1,
      CAST(NULLIF(regexp_extract(opens_at, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 2), '') AS INT) AS m1,
      coalesce(CAST(NULLIF(regexp_extract(opens_at, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 3), '') AS INT), 0) AS s1,
      CAST(NULLIF(regexp_extract(closes_at, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 1), '') AS INT) AS h2,
      CAST(NULLIF(regexp_extract(closes_at, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 2), '') AS INT) AS m2,
      coalesce(CAST(NULLIF(regexp_extract(closes_at, '^\\s*(\\d{1,2}):(\\d{1,2})(?::(\\d{1,2}))?\\s*$', 3), '') AS INT), 0) AS s2
    FROM restaurants)
)
SELECT id AS restaurant_id, name, rating FROM r
WHERE opens_at <= '20:00:00' AND '20:00:00' <= closes_at AND coalesce(rating, 0) >= 3.5
  AND id IN (SELECT restaurant_id FROM dishes
             WHERE coalesce(available, true) AND NULLIF(lower(trim(category)), '') = 'pizza')
"""

COHORT_RETENTION_SQL = """
WITH latest AS (SELECT DISTINCT ON (id) * FROM food_orders ORDER BY id, updated_at DESC),
live AS (SELECT DISTINCT user_id, year(created_at) * 12 + month(created_at) - 1 AS m FROM latest
         WHERE created_at IS NOT NULL
           AND lower(trim(status)) IN ('pending', 'confirmed', 'preparing', 'ready', 'delivered')
           AND coalesce(lower(trim(delivery_type)), 'pickup') IN ('delivery', 'pickup', 'dine_in')),
firsts AS (SELECT user_id, min(m) AS f FROM live GROUP BY user_id),
sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY f)
SELECT CAST(f // 12 AS INT) AS cohort_year, CAST(f % 12 + 1 AS INT) AS cohort_month, CAST(m - f AS INT) AS months_since,
       count(*) AS customers, n AS cohort_size,
       CAST(round(CAST(100 * count(*) AS DECIMAL(18, 6)) / n, 2) AS DOUBLE) AS retention_pct
FROM live JOIN firsts USING (user_id) JOIN sizes USING (f) GROUP BY f, m, n
"""
