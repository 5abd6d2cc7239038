"""SQL building blocks for the check queries that test the jobs.

Each job module keeps, beside its code, a SQL statement that computes the same
result over the raw feeds registered as views under their table names. The
statements are plain SQL of the kind DuckDB runs, and serve as independent
checks of the DataFrame jobs in the tests.
"""

from __future__ import annotations


def iso(col: str) -> str:
    """SQL for: ``col`` as a date when it is exact ISO ``yyyy-MM-dd`` of a real day, else null."""
    return f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE END)"


def number(col: str) -> str:
    """SQL for: a text cell as a double (trimmed; sign, digits, optional decimals and exponent)."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN (CASE WHEN contains({t}, '.') "
        f"THEN regexp_full_match({t}, '[+-]?[0-9]+\\.[0-9]+([eE][+-]?[0-9]+)?') "
        f"ELSE regexp_full_match({t}, '[+-]?[0-9]+') END) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


# Current sales: valid day; per (date, store, product) the latest load, ties the larger record id.
CURRENT_SALES = f"""
current_sales AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY loaded_at DESC, record_id DESC) AS rn
    FROM (SELECT * EXCLUDE (sale_date), {iso('sale_date')} AS date FROM store_sales)
    WHERE date IS NOT NULL
  ) WHERE rn = 1
)"""

# One weather reading per (date, store): latest report, ties larger temperature.
LATEST_WEATHER = f"""
latest_weather AS (
  SELECT date, store_id, city, temperature, rain_mm, reported_at FROM (
    SELECT *, row_number() OVER (PARTITION BY date, store_id ORDER BY reported_at DESC, temperature DESC NULLS LAST) AS rn
    FROM (SELECT {iso('obs_date')} AS date, store_id, city, {number('temperature')} AS temperature,
                 {number('rain_mm')} AS rain_mm, reported_at FROM store_weather)
    WHERE date IS NOT NULL
  ) WHERE rn = 1
)"""

# One promotion row per (date, product).
CLEAN_PROMOTIONS = f"""
clean_promotions AS (
  SELECT date, product_id, max(promo_active) AS promo_active, max(discount) AS discount,
         arg_min_null(promo_type, (discount IS NULL, -discount, promo_type IS NULL, promo_type)) AS promo_type
  FROM (SELECT {iso('promo_date')} AS date, product_id, promo_active, discount, lower(trim(promo_type)) AS promo_type
        FROM product_promos)
  WHERE date IS NOT NULL
  GROUP BY date, product_id
)"""

# One event row per (date, city).
CLEAN_CITY_EVENTS = f"""
clean_city_events AS (
  SELECT date, city,
         arg_min(event_name, (event_impact IS NULL, -event_impact, event_name)) AS event_name,
         max(event_impact) AS event_impact
  FROM (SELECT {iso('event_date')} AS date, city, event_name, event_impact FROM city_events)
  WHERE date IS NOT NULL
  GROUP BY date, city
)"""

# The feature table with defaults filled.
FEATURE_TABLE = f"""
{CURRENT_SALES},
{LATEST_WEATHER},
{CLEAN_PROMOTIONS},
{CLEAN_CITY_EVENTS},
joined AS (
  SELECT s.date, s.store_id, s.product_id, s.city, s.category, s.units_sold, s.unit_price, s.stock,
         w.temperature, w.rain_mm, p.promo_active, p.discount, e.event_name, e.event_impact
  FROM current_sales s
  LEFT JOIN latest_weather w ON w.date = s.date AND w.store_id = s.store_id
  LEFT JOIN clean_promotions p ON p.date = s.date AND p.product_id = s.product_id
  LEFT JOIN clean_city_events e ON e.date = s.date AND e.city = s.city
),
feature_table AS (
  SELECT date, store_id, product_id, city, category, units_sold, unit_price, stock, temperature,
         coalesce(rain_mm, 0.0) AS rain_mm, coalesce(promo_active, 0) AS promo_active,
         coalesce(discount, 0.0) AS discount, event_name, coalesce(event_impact, 0.0) AS event_impact,
         year(date)::INTEGER AS year, month(date)::INTEGER AS month, (dayofweek(date) + 1)::INTEGER AS day_of_week,
         (CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
         coalesce(lag(units_sold, 7) OVER w, 0)::BIGINT AS units_lag_7,
         coalesce(avg(units_sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS units_mean_7
  FROM joined
  WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date)
)"""

# Trailing-mean forecasts in the published forecast layout.
FORECASTS = f"""
{FEATURE_TABLE},
scored AS (SELECT *, units_mean_7 AS prediction FROM feature_table WHERE date >= DATE '2025-10-01'),
forecasts AS (
  SELECT strftime(date, '%Y-%m-%d') AS date, store_id, product_id, category,
         round(prediction)::DOUBLE AS forecast_units, round(0.82 * prediction)::DOUBLE AS lower,
         round(1.18 * prediction)::DOUBLE AS upper, 'trailing_mean' AS model
  FROM scored
)"""

# Recommendations from the trailing-mean forecasts.
RECOMMENDATIONS = f"""
{FORECASTS},
horizon AS (
  SELECT * FROM forecasts
  WHERE date::DATE <= (SELECT min(date::DATE) FROM forecasts) + INTERVAL 6 DAY
),
demand AS (
  SELECT store_id, product_id, category, sum(forecast_units)::DOUBLE AS demand
  FROM horizon GROUP BY store_id, product_id, category
),
stock_level AS (SELECT store_id, product_id, max(stock) AS stock FROM current_sales GROUP BY store_id, product_id),
planned AS (
  SELECT d.store_id, d.product_id, d.category, d.demand, s.stock::DOUBLE AS stock,
         round(1.2 * d.demand)::DOUBLE AS target_stock
  FROM demand d LEFT JOIN stock_level s USING (store_id, product_id)
),
recommendations AS (
  SELECT store_id, product_id, category, demand, stock, target_stock,
         (CASE WHEN target_stock > stock THEN target_stock - stock ELSE 0 END)::DOUBLE AS reorder_units,
         CASE WHEN (CASE WHEN target_stock > stock THEN target_stock - stock ELSE 0 END) > 0.55 * demand THEN 'ALTA'
              WHEN (CASE WHEN target_stock > stock THEN target_stock - stock ELSE 0 END) > 0 THEN 'MEDIA'
              ELSE 'BAJA' END AS priority
  FROM planned
)"""
