"""Reference SQL (DuckDB dialect) for the cleaning and panel queries.

Each statement reads the raw ``charging_sessions`` table and states the rules
independently of the Spark code: string-level parsing, an explicit hour
series per session and an explicit per-series hour grid joined to the
observed hours. Tests compare the Spark queries with these results.
"""

from voltspan.sources.raw_sessions import MISSING_TOKENS, SESSION_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_RAW_COLUMNS = ",\n    ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in SESSION_COLUMNS)
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _number(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END"


def _clock(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]') THEN "
        f"CAST(split_part({t}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({t}, ':', 2) AS BIGINT) * 60 "
        f"+ CAST(split_part({t}, ':', 3) AS BIGINT) END"
    )


def _key(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN {t} IN ('', 'nan') THEN NULL ELSE {t} END"


_DATE = _trim("date")

# Distinct raw lines with their copy count, parsed and tagged with a reject reason.
CLEANING_CTE = f"""
raw AS (
  SELECT
    {_RAW_COLUMNS}
  FROM charging_sessions
),
lines AS (SELECT *, count(*) AS copies FROM raw GROUP BY ALL),
parts AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match({_DATE}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({_DATE}, '%m/%d/%Y') END,
      CASE WHEN regexp_full_match({_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?')
           THEN TRY_CAST({_DATE} AS TIMESTAMP) END
    ) AS day,
    {_clock('connected_time')} AS conn_s,
    {_clock('disconnected_time')} AS disc_s,
    {_key('station_name')} AS k_station,
    {_key('location_name')} AS k_location,
    {_number('charge_duration_min')} AS charge,
    {_number('connected_duration_min')} AS connected,
    {_number('energy_provided_kwh')} AS energy
  FROM lines
),
timed AS (
  SELECT *,
    day + to_seconds(conn_s) AS s_start,
    day + to_seconds(disc_s) AS s_end0
  FROM parts
),
sessions AS (
  SELECT *,
    CASE WHEN s_end0 <= s_start THEN s_end0 + INTERVAL 1 DAY ELSE s_end0 END AS s_end,
    CASE WHEN s_end0 <= s_start THEN 1 ELSE 0 END AS overnight
  FROM timed
),
classified AS (
  SELECT *,
    date_diff('microsecond', s_start, s_end) / 60000000.0 AS actual_min,
    CASE
      WHEN s_start IS NULL OR s_end IS NULL OR k_station IS NULL OR k_location IS NULL
           OR charge IS NULL OR connected IS NULL OR energy IS NULL THEN 'missing'
      WHEN NOT (s_end > s_start AND energy >= 0 AND charge > 0 AND connected > 0 AND connected >= charge
                AND date_diff('microsecond', s_start, s_end) / 60000000.0 BETWEEN 1 AND 10080) THEN 'invalid'
    END AS reason
  FROM sessions
),
clean AS (SELECT * FROM classified WHERE reason IS NULL)
"""

SLICES_CTE = """
slices AS (
  SELECT k_station, k_location, s_start, s_end, energy, actual_min, charge, h AS hour_ts,
         date_diff('microsecond', greatest(s_start, h), least(s_end, h + INTERVAL 1 HOUR)) / 60000000.0 AS overlap,
         CASE WHEN h = date_trunc('hour', s_start) THEN 1 ELSE 0 END AS is_start
  FROM clean,
       UNNEST(generate_series(date_trunc('hour', s_start), date_trunc('hour', s_end - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS g(h)
),
observed AS (
  SELECT k_station AS station_name, k_location AS location_name, hour_ts,
         count(*)::BIGINT AS session_count, sum(is_start)::BIGINT AS session_starts,
         sum(energy * overlap / actual_min) AS total_energy_kwh, sum(overlap) AS occupied_minutes,
         avg(charge) AS avg_duration_min
  FROM slices GROUP BY ALL
),
grid AS (
  SELECT station_name, location_name, h AS hour_ts
  FROM (SELECT station_name, location_name, min(hour_ts) AS lo, max(hour_ts) AS hi FROM observed GROUP BY ALL) s,
       UNNEST(generate_series(lo, hi, INTERVAL 1 HOUR)) AS g(h)
),
panel AS (
  SELECT g.station_name, g.location_name, g.hour_ts,
         coalesce(o.session_count, 0)::BIGINT AS session_count,
         coalesce(o.session_starts, 0)::BIGINT AS session_starts,
         coalesce(o.total_energy_kwh, 0.0) AS total_energy_kwh,
         coalesce(o.occupied_minutes, 0.0) AS occupied_minutes,
         coalesce(o.avg_duration_min, 0.0) AS avg_duration_min,
         coalesce(o.occupied_minutes, 0.0) / 60.0 AS occupancy_rate_proxy
  FROM grid g LEFT JOIN observed o USING (station_name, location_name, hour_ts)
)
"""

CLEANING_REPORT_SQL = f"""
WITH {CLEANING_CTE}
SELECT
  sum(copies)::BIGINT AS input_rows,
  sum(copies - 1)::BIGINT AS duplicates_removed,
  count(*) FILTER (WHERE reason = 'missing')::BIGINT AS missing_removed,
  count(*) FILTER (WHERE reason = 'invalid')::BIGINT AS invalid_physical_sessions_removed,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS clean_rows,
  count(*) FILTER (WHERE reason IS NULL AND overnight = 1)::BIGINT AS overnight_sessions,
  (count(*) FILTER (WHERE reason IS NULL AND overnight = 1))::DOUBLE
    / nullif(count(*) FILTER (WHERE reason IS NULL), 0) AS overnight_session_fraction,
  min(s_start) FILTER (WHERE reason IS NULL) AS session_start_min,
  max(s_start) FILTER (WHERE reason IS NULL) AS session_start_max
FROM classified
"""

REJECTS_BY_STATION_SQL = f"""
WITH {CLEANING_CTE}
SELECT {_key('station_name')} AS station_name, {_key('location_name')} AS location_name,
       sum(copies)::BIGINT AS input_rows, sum(copies - 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE reason = 'missing')::BIGINT AS missing_rows,
       count(*) FILTER (WHERE reason = 'invalid')::BIGINT AS invalid_rows,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS clean_rows
FROM classified GROUP BY 1, 2
"""

OBSERVED_STATION_HOURS_SQL = f"""
WITH {CLEANING_CTE}, {SLICES_CTE.strip()}
SELECT * FROM observed
"""

STATION_HOUR_PANEL_SQL = f"""
WITH {CLEANING_CTE}, {SLICES_CTE.strip()}
SELECT * FROM panel
"""

SYSTEM_HOURLY_SERIES_SQL = f"""
WITH {CLEANING_CTE}, {SLICES_CTE.strip()}
SELECT hour_ts, sum(session_count)::BIGINT AS global_session_count, sum(total_energy_kwh) AS global_energy_kwh,
       count(*)::BIGINT AS series_present
FROM panel GROUP BY hour_ts
"""

PANEL_SUMMARY_SQL = f"""
WITH {CLEANING_CTE}, {SLICES_CTE.strip()}
SELECT count(*)::BIGINT AS rows, count(DISTINCT station_name)::BIGINT AS stations,
       count(DISTINCT location_name)::BIGINT AS locations, count(DISTINCT hour_ts)::BIGINT AS hours,
       min(hour_ts) AS "start", max(hour_ts) AS "end", avg(session_count) AS target_mean,
       avg(CASE WHEN session_count = 0 THEN 1.0 ELSE 0.0 END) AS target_zero_fraction,
       avg(CASE WHEN total_energy_kwh = 0 THEN 1.0 ELSE 0.0 END) AS energy_zero_fraction,
       sum(session_count)::BIGINT AS total_session_hours, sum(total_energy_kwh) AS total_energy_kwh
FROM panel
"""

ENERGY_BY_DEMAND_LEVEL_SQL = f"""
WITH {CLEANING_CTE}, {SLICES_CTE.strip()}
SELECT session_count, avg(total_energy_kwh) AS mean_energy_kwh, count(*)::BIGINT AS rows
FROM panel GROUP BY session_count
"""

SEASONAL_PROFILES_SQL = f"""
WITH {CLEANING_CTE}, {SLICES_CTE.strip()}
SELECT 'hour' AS profile, hour(hour_ts)::INTEGER AS slot, avg(session_count) AS mean_session_count,
       avg(total_energy_kwh) AS mean_energy_kwh, count(*)::BIGINT AS rows
FROM panel GROUP BY 2
UNION ALL
SELECT 'weekday', (isodow(hour_ts) - 1)::INTEGER, avg(session_count), avg(total_energy_kwh), count(*)::BIGINT
FROM panel GROUP BY 2
"""

TOP_STATION_DAYS_SQL = f"""
WITH {CLEANING_CTE}, {SLICES_CTE.strip()},
days AS (
  SELECT station_name, location_name, CAST(hour_ts AS DATE) AS day,
         sum(session_count)::BIGINT AS session_hours, sum(total_energy_kwh) AS energy_kwh
  FROM panel GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY session_hours DESC, energy_kwh DESC, station_name, location_name, day))::INTEGER AS rank,
       station_name, location_name, day, session_hours, energy_kwh
FROM days
ORDER BY rank
LIMIT 100
"""

MONTHLY_SESSION_COUNTS_SQL = f"""
WITH {CLEANING_CTE},
starts AS (
  SELECT date_trunc('month', s_start)::DATE AS m, sum(copies) AS n FROM timed WHERE s_start IS NOT NULL GROUP BY 1
)
SELECT CAST(g.m AS DATE) AS month_start, coalesce(s.n, 0)::BIGINT AS sessions
FROM (SELECT min(m) AS lo, max(m) AS hi FROM starts) b,
     UNNEST(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS g(m)
LEFT JOIN starts s ON s.m = CAST(g.m AS DATE)
"""

ORACLE_SQL = {
    "cleaning_report": CLEANING_REPORT_SQL,
    "rejects_by_station": REJECTS_BY_STATION_SQL,
    "observed_station_hours": OBSERVED_STATION_HOURS_SQL,
    "station_hour_panel": STATION_HOUR_PANEL_SQL,
    "system_hourly_series": SYSTEM_HOURLY_SERIES_SQL,
    "panel_summary": PANEL_SUMMARY_SQL,
    "energy_by_demand_level": ENERGY_BY_DEMAND_LEVEL_SQL,
    "seasonal_profiles": SEASONAL_PROFILES_SQL,
    "top_station_days": TOP_STATION_DAYS_SQL,
    "monthly_session_counts": MONTHLY_SESSION_COUNTS_SQL,
}
