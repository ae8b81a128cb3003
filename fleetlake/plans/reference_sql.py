"""Plain-SQL statements of what the lake's queries return.

Each constant is one DuckDB query over the input tables registered as views
under their own names.  They restate the cleaning rules in SQL so that tests
can compare every Spark job with an independent formulation.  Shared steps
(Bronze rows, Silver rows) are common table expressions reused by the others.
"""

# The 29 white-space code points stripped from text (same set as
# fleetlake.functions.text.WHITESPACE_CLASS).
WS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_sql(expr: str) -> str:
    """SQL that strips leading and trailing white space."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def truncated_number_sql(expr: str, target: str = "BIGINT") -> str:
    """SQL for the lenient number rule: numeric text truncated toward zero as ``target``."""
    t = strip_sql(f"CAST({expr} AS VARCHAR)")
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {target}) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') THEN "
        f"COALESCE(TRY_CAST(NULLIF(NULLIF(regexp_extract({t}, '^([+-]?[0-9]*)', 1), '+'), '-') AS {target}), 0) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[eE][+-]?[0-9]+') THEN "
        f"TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS {target}) END"
    )


MESSAGE_COLS = (
    "vin, manufacturer, model, gearPosition, frontLeftDoorState, wipersState, "
    "driverSeatbeltState, latitude, longitude"
)

BRONZE_CTE = f"""
bronze_parsed AS (
  SELECT *, {truncated_number_sql('timestamp')} AS _ms FROM telemetry_messages
),
bronze AS (
  SELECT ingest_seq, batch_id, vin, _ms AS timestamp, manufacturer, model, gearPosition,
         CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity,
         frontLeftDoorState, wipersState, driverSeatbeltState, latitude, longitude,
         make_timestamp(_ms * 1000) AS ts_utc,
         strftime(make_timestamp(_ms * 1000), '%Y-%m-%d') AS date,
         CAST(extract(hour FROM make_timestamp(_ms * 1000)) AS SMALLINT) AS hour
  FROM bronze_parsed
  WHERE _ms >= -9214560000000 AND _ms < 9214646400000
)"""

GEAR_SQL = (
    "CASE WHEN gearPosition = 'NEUTRAL' THEN 0 WHEN gearPosition = 'REVERSE' THEN -1 "
    f"ELSE {truncated_number_sql('gearPosition')} END"
)

SILVER_STEPS_CTE = f"""{BRONZE_CTE},
steps AS (
  SELECT * REPLACE ({strip_sql('manufacturer')} AS manufacturer, CAST(_g AS SMALLINT) AS gearPosition)
  FROM (SELECT *, {GEAR_SQL} AS _g FROM bronze WHERE length(vin) > 0)
  WHERE _g BETWEEN -32768 AND 32767
)"""

SILVER_CTE = f"""{SILVER_STEPS_CTE},
silver AS (
  SELECT * EXCLUDE (_g) FROM steps
  QUALIFY row_number() OVER (PARTITION BY vin, timestamp ORDER BY ingest_seq DESC) = 1
)"""

SILVER_FILTERED_CTE = f"""{SILVER_STEPS_CTE},
silver AS (
  SELECT * EXCLUDE (_g) REPLACE (CAST(trunc(velocity) AS SMALLINT) AS velocity) FROM steps
  WHERE velocity BETWEEN 0 AND 300
  QUALIFY row_number() OVER (PARTITION BY vin, timestamp ORDER BY ingest_seq DESC) = 1
)"""

GOLD_CTE = """gold AS (
  SELECT vin, max(ts_utc) AS last_reported_timestamp,
         arg_max(frontLeftDoorState, ts_utc) FILTER (WHERE frontLeftDoorState IS NOT NULL) AS front_left_door_state,
         arg_max(wipersState, ts_utc) FILTER (WHERE wipersState IS NOT NULL) AS wipers_state
  FROM silver GROUP BY vin
)"""

HOURLY_CTE = """hourly AS (
  SELECT date_trunc('hour', ts_utc) AS date_hour, vin, max(velocity) AS top_velocity, count(*) AS messages
  FROM silver WHERE velocity IS NOT NULL GROUP BY 1, 2
),
report AS (
  SELECT date_hour, vin, top_velocity FROM hourly
  QUALIFY row_number() OVER (PARTITION BY date_hour ORDER BY top_velocity DESC, vin) <= 10
)"""

BRONZE_ROWS = f"WITH {BRONZE_CTE} SELECT * FROM bronze"
BRONZE_AFTER_MIDDLE_DAY = f"""WITH {BRONZE_CTE},
middle AS (
  SELECT CAST(floor(quantile_cont(day, 0.5)) AS BIGINT) AS day
  FROM (SELECT DISTINCT CAST(date_diff('day', DATE '1970-01-01', CAST(ts_utc AS DATE)) AS DOUBLE) AS day FROM bronze)
)
SELECT bronze.* FROM bronze, middle WHERE timestamp > (day * 24 - 1) * 3600000"""
SILVER_ROWS = f"WITH {SILVER_CTE} SELECT * FROM silver"
SILVER_FILTERED_ROWS = f"WITH {SILVER_FILTERED_CTE} SELECT * FROM silver"
VEHICLE_LAST_STATE = f"WITH {SILVER_CTE}, {GOLD_CTE} SELECT * FROM gold"
TOP_SPEEDS_PER_HOUR = f"WITH {SILVER_CTE}, {HOURLY_CTE} SELECT * FROM report"
TOP_SPEEDS_FILTERED = f"WITH {SILVER_FILTERED_CTE}, {HOURLY_CTE} SELECT * FROM report"
SPEED_REPORT_LINES = (
    f"WITH {SILVER_CTE}, {HOURLY_CTE} SELECT row_number() OVER "
    "(ORDER BY date_hour, top_velocity DESC, vin) AS line, * FROM report"
)
HOURLY_MAX_VELOCITY = f"WITH {SILVER_CTE}, {HOURLY_CTE} SELECT * FROM hourly"
LAST_SEATBELT_STATE = f"""WITH {SILVER_CTE}
SELECT vin, max(ts_utc) AS last_seen,
       arg_max(driverSeatbeltState, ts_utc) FILTER (WHERE driverSeatbeltState IS NOT NULL) AS driver_seatbelt_state
FROM silver GROUP BY vin"""
LAKE_ROW_COUNTS = f"""WITH {SILVER_CTE}, {GOLD_CTE}, {HOURLY_CTE}
SELECT 'bronze' AS dataset, (SELECT count(*) FROM bronze) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)
UNION ALL SELECT 'report', (SELECT count(*) FROM report)"""

INJECTION_RULE = r"'[^']*'|;|\b(?:ALTER|CREATE|DELETE|DROP|EXEC|EXECUTE|INSERT|MERGE|SELECT|UPDATE|UNION)\b"
INJECTION_HITS = f"""WITH {BRONZE_CTE}
SELECT 'vin' AS "column", vin AS value, '{INJECTION_RULE.replace("'", "''")}' AS pattern
FROM bronze WHERE regexp_matches(vin, '{INJECTION_RULE.replace("'", "''")}', 'i')"""

REJECT_REASONS_CTE = f"""{BRONZE_CTE},
tagged AS (
  SELECT t.ingest_seq, t.batch_id, t.vin, t.timestamp, t.gearPosition, b.timestamp AS _ms,
         CASE WHEN b.ingest_seq IS NULL THEN 'invalid_timestamp'
              WHEN NOT coalesce(length(t.vin) > 0, false) THEN 'missing_vin'
              WHEN NOT coalesce((CASE WHEN t.gearPosition = 'NEUTRAL' THEN 0 WHEN t.gearPosition = 'REVERSE' THEN -1
                   ELSE {truncated_number_sql('t.gearPosition')} END) BETWEEN -32768 AND 32767, false) THEN 'invalid_gear'
         END AS reason
  FROM telemetry_messages t LEFT JOIN bronze b USING (ingest_seq)
),
ranked AS (
  SELECT *, CASE WHEN reason IS NULL AND ingest_seq < max(CASE WHEN reason IS NULL THEN ingest_seq END) OVER (PARTITION BY vin, _ms)
                 THEN 'superseded_duplicate' ELSE reason END AS final_reason
  FROM tagged
)"""
QUARANTINE = f"""WITH {REJECT_REASONS_CTE}
SELECT ingest_seq, batch_id, vin, timestamp, gearPosition, final_reason AS reason
FROM ranked WHERE final_reason IS NOT NULL"""

CLEANING_AUDIT = f"""WITH {REJECT_REASONS_CTE},
m AS (SELECT
  (SELECT count(*) FROM telemetry_messages) AS raw_rows,
  (SELECT count(*) FROM bronze) AS bronze_rows,
  (SELECT count(*) FROM bronze WHERE manufacturer IS NOT NULL AND {strip_sql('manufacturer')} <> manufacturer) AS trimmed,
  (SELECT count(*) FROM bronze WHERE NOT coalesce(length(vin) > 0, false)) AS no_vin,
  (SELECT count(*) FROM bronze WHERE length(vin) > 0) AS gear_in,
  (SELECT count(*) FROM bronze WHERE length(vin) > 0 AND gearPosition = 'NEUTRAL') AS neutral,
  (SELECT count(*) FROM bronze WHERE length(vin) > 0 AND gearPosition = 'REVERSE') AS reverse,
  (SELECT count(*) FROM ranked WHERE reason = 'invalid_gear') AS bad_gear,
  (SELECT count(*) FROM ranked WHERE reason IS NULL) AS dedup_in,
  (SELECT count(*) FROM ranked WHERE final_reason = 'superseded_duplicate') AS dups
)
SELECT 'invalid_timestamp' AS rule, raw_rows AS rows_in, raw_rows - bronze_rows AS rows_affected FROM m
UNION ALL SELECT 'manufacturer_trimmed', bronze_rows, trimmed FROM m
UNION ALL SELECT 'missing_vin', bronze_rows, no_vin FROM m
UNION ALL SELECT 'neutral_replaced', gear_in, neutral FROM m
UNION ALL SELECT 'reverse_replaced', gear_in, reverse FROM m
UNION ALL SELECT 'invalid_gear', gear_in, bad_gear FROM m
UNION ALL SELECT 'duplicate_key', dedup_in, dups FROM m"""

BRONZE_REPEATED_KEYS = f"""WITH {BRONZE_CTE}
SELECT vin, timestamp, count(*) AS copies FROM bronze GROUP BY ALL HAVING count(*) > 1"""

STATE_DISAGREEMENTS = f"""WITH {SILVER_CTE}, {GOLD_CTE},
j AS (SELECT coalesce(g.vin, s.vin) AS vin, g.vin IS NOT NULL AS in_e, s.vin IS NOT NULL AS in_p,
             g.last_reported_timestamp AS e_ts, s.last_reported_timestamp AS p_ts,
             g.front_left_door_state AS e_door, s.front_left_door_state AS p_door,
             g.wipers_state AS e_w, s.wipers_state AS p_w
      FROM gold g FULL OUTER JOIN vin_state_snapshot s ON g.vin = s.vin)
SELECT vin, 'missing_in_snapshot' AS issue FROM j WHERE in_e AND NOT in_p
UNION ALL SELECT vin, 'absent_from_messages' FROM j WHERE in_p AND NOT in_e
UNION ALL SELECT vin, 'timestamp_mismatch' FROM j WHERE in_e AND in_p AND e_ts IS DISTINCT FROM p_ts
UNION ALL SELECT vin, 'door_mismatch' FROM j WHERE in_e AND in_p AND e_door IS DISTINCT FROM p_door
UNION ALL SELECT vin, 'wipers_mismatch' FROM j WHERE in_e AND in_p AND e_w IS DISTINCT FROM p_w"""

FAILED_BATCHES = """WITH r AS (SELECT batch_id, count(*) AS n FROM telemetry_messages GROUP BY 1),
b AS (SELECT i.*, coalesce(r.n, 0) AS received_count FROM ingest_batches i LEFT JOIN r USING (batch_id))
SELECT batch_id, requested_at, http_status, requested_amount, received_count,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
            ELSE 'short_response' END AS issue
FROM b WHERE http_status IS NULL OR http_status <> 200 OR received_count < requested_amount"""

DUPLICATE_CONFLICTS = f"""WITH {BRONZE_CTE},
v AS (SELECT vin, timestamp, count(*) AS c, max(ingest_seq) AS s FROM bronze WHERE length(vin) > 0
      GROUP BY vin, timestamp, manufacturer, model, gearPosition, velocity, frontLeftDoorState, wipersState,
               driverSeatbeltState, latitude, longitude, ts_utc, date, hour)
SELECT vin, timestamp, sum(c) AS copies, count(*) AS versions, max(s) AS kept_seq
FROM v GROUP BY vin, timestamp HAVING count(*) >= 2"""

REJECTED_GEARS = f"""WITH {BRONZE_CTE}
SELECT gearPosition AS gear_value, count(*) AS rows FROM bronze
WHERE length(vin) > 0 AND NOT coalesce(({GEAR_SQL}) BETWEEN -32768 AND 32767, false)
GROUP BY 1"""

CHANGED_NAMES = f"""WITH {BRONZE_CTE}
SELECT manufacturer AS original, {strip_sql('manufacturer')} AS stripped, count(*) AS rows
FROM bronze WHERE manufacturer IS NOT NULL AND {strip_sql('manufacturer')} <> manufacturer GROUP BY 1, 2"""

BATCH_ORDER = f"""WITH v AS (
  SELECT batch_id, ingest_seq, {truncated_number_sql('timestamp', 'HUGEINT')} AS t FROM telemetry_messages
),
d AS (SELECT batch_id, t, lag(t) OVER (PARTITION BY batch_id ORDER BY ingest_seq) AS p FROM v WHERE t IS NOT NULL),
s AS (SELECT batch_id, count(*) AS n, bool_or(t < p) AS fell, bool_or(t > p) AS rose FROM d GROUP BY 1),
b AS (SELECT DISTINCT batch_id FROM telemetry_messages)
SELECT b.batch_id, coalesce(n, 0) AS n_times,
       CASE WHEN coalesce(n, 0) = 0 THEN 'UNSORTED' WHEN NOT coalesce(fell, false) THEN 'sorted_asc'
            WHEN NOT coalesce(rose, false) THEN 'sorted_desc' ELSE 'UNSORTED' END AS order_label
FROM b LEFT JOIN s USING (batch_id)"""

LAYER_SHAPES = f"""WITH {SILVER_CTE}, {GOLD_CTE}, {HOURLY_CTE}
SELECT 'bronze' AS layer, (SELECT count(*) FROM bronze) AS row_count, 16 AS column_count, true AS has_date, true AS has_hour
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver), 16, true, true
UNION ALL SELECT 'gold', (SELECT count(*) FROM gold), 4, false, false
UNION ALL SELECT 'report', (SELECT count(*) FROM report), 3, false, false"""

BRONZE_NULL_COUNTS = f"""WITH {BRONZE_CTE}
SELECT 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM bronze
UNION ALL SELECT 'batch_id', count(*) FILTER (WHERE batch_id IS NULL) FROM bronze
UNION ALL SELECT 'vin', count(*) FILTER (WHERE vin IS NULL) FROM bronze
UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM bronze
UNION ALL SELECT 'manufacturer', count(*) FILTER (WHERE manufacturer IS NULL) FROM bronze
UNION ALL SELECT 'model', count(*) FILTER (WHERE model IS NULL) FROM bronze
UNION ALL SELECT 'gearPosition', count(*) FILTER (WHERE gearPosition IS NULL) FROM bronze
UNION ALL SELECT 'velocity', count(*) FILTER (WHERE velocity IS NULL OR isnan(velocity)) FROM bronze
UNION ALL SELECT 'frontLeftDoorState', count(*) FILTER (WHERE frontLeftDoorState IS NULL) FROM bronze
UNION ALL SELECT 'wipersState', count(*) FILTER (WHERE wipersState IS NULL) FROM bronze
UNION ALL SELECT 'driverSeatbeltState', count(*) FILTER (WHERE driverSeatbeltState IS NULL) FROM bronze
UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) FROM bronze
UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) FROM bronze
UNION ALL SELECT 'ts_utc', count(*) FILTER (WHERE ts_utc IS NULL) FROM bronze
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL) FROM bronze
UNION ALL SELECT 'hour', count(*) FILTER (WHERE hour IS NULL) FROM bronze"""

DISTINCT_VINS = f"""WITH {SILVER_CTE}, {GOLD_CTE}
SELECT 'bronze' AS layer, (SELECT count(DISTINCT vin) FROM bronze) AS distinct_vins
UNION ALL SELECT 'silver', (SELECT count(DISTINCT vin) FROM silver)
UNION ALL SELECT 'gold', (SELECT count(DISTINCT vin) FROM gold)"""

TIME_GEAR_RANGES = f"""WITH {SILVER_CTE}
SELECT (SELECT min(ts_utc) FROM bronze) AS min_ts_utc, (SELECT max(ts_utc) FROM bronze) AS max_ts_utc,
       (SELECT min(gearPosition) FROM silver) AS min_gear, (SELECT max(gearPosition) FROM silver) AS max_gear"""

PARTITION_COUNTS = f"WITH {BRONZE_CTE} SELECT date, hour, count(*) AS rows FROM bronze GROUP BY 1, 2"

VALUE_COUNTS = f"""WITH {BRONZE_CTE},
long AS (
  SELECT 'gearPosition' AS column_name, gearPosition AS value FROM bronze
  UNION ALL SELECT 'driverSeatbeltState', driverSeatbeltState FROM bronze
  UNION ALL SELECT 'frontLeftDoorState', frontLeftDoorState FROM bronze
  UNION ALL SELECT 'wipersState', CAST(wipersState AS VARCHAR) FROM bronze
  UNION ALL SELECT 'manufacturer', manufacturer FROM bronze
  UNION ALL SELECT 'model', model FROM bronze
),
c AS (SELECT column_name, value, count(*) AS rows FROM long GROUP BY 1, 2)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
       value, rows
FROM c QUALIFY rank <= 10"""

DUPLICATE_ROWS = f"""WITH {BRONZE_CTE}
SELECT (SELECT count(*) FROM bronze) - (SELECT count(*) FROM (SELECT DISTINCT vin, timestamp FROM bronze)) AS duplicate_rows"""

HOURLY_VOLUME = f"""WITH {BRONZE_CTE}
SELECT date_trunc('hour', ts_utc) AS date_hour, count(*) AS rows FROM bronze GROUP BY 1 ORDER BY 1 DESC LIMIT 24"""

POSITION_DENSITY = f"""WITH {BRONZE_CTE}
SELECT CAST(floor(longitude / 10.0) AS INTEGER) AS lon_cell, CAST(floor(latitude / 10.0) AS INTEGER) AS lat_cell,
       count(*) AS rows
FROM bronze WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2"""

BUSIEST_VIN_SPEEDS = f"""WITH {BRONZE_CTE},
top AS (SELECT vin FROM bronze WHERE vin IS NOT NULL GROUP BY vin ORDER BY count(*) DESC, vin LIMIT 1)
SELECT velocity, count(*) AS rows FROM bronze WHERE vin = (SELECT vin FROM top) GROUP BY 1"""

SILVER_RULE_VIOLATIONS = f"""WITH {SILVER_CTE}
SELECT count(*) FILTER (WHERE regexp_matches(manufacturer, '{WS}$')) AS trailing_space_names,
       count(*) FILTER (WHERE gearPosition <> floor(gearPosition)) AS fractional_gears,
       count(*) FILTER (WHERE velocity < 0 OR velocity > 300) AS speed_outliers
FROM silver"""

TOP_SPEED_SUMMARY = f"""WITH {SILVER_CTE}, {HOURLY_CTE}
SELECT count(top_velocity) AS count, avg(top_velocity) AS mean,
       CASE WHEN count(top_velocity) >= 2 THEN stddev_samp(top_velocity) END AS std, min(top_velocity) AS min,
       quantile_cont(top_velocity, 0.25) AS p25, quantile_cont(top_velocity, 0.5) AS p50,
       quantile_cont(top_velocity, 0.75) AS p75, max(top_velocity) AS max
FROM report"""

GOLD_STATE_COUNTS = f"""WITH {SILVER_CTE}, {GOLD_CTE}
SELECT 'front_left_door_state' AS column_name, front_left_door_state AS value, count(*) AS rows FROM gold GROUP BY 2
UNION ALL SELECT 'wipers_state', CAST(wipers_state AS VARCHAR), count(*) FROM gold GROUP BY 2"""

FIRST_SPEED_OUTLIERS = f"""WITH {BRONZE_CTE}
SELECT * FROM bronze WHERE velocity > 300 ORDER BY ingest_seq LIMIT 3"""

SILVER_WITH_VIN_AND_SPEED = f"""WITH {SILVER_CTE}
SELECT * FROM silver WHERE vin IS NOT NULL AND velocity IS NOT NULL AND NOT isnan(velocity)"""

CONSTANT_SPEED_VINS = f"""WITH {SILVER_CTE}
SELECT vin, count(*) AS rows, min(velocity) AS velocity FROM silver WHERE velocity IS NOT NULL
GROUP BY vin HAVING count(*) >= 100 AND min(velocity) = max(velocity)"""

HOURLY_ACTIVE_VINS = f"""WITH {SILVER_CTE}
SELECT date_trunc('hour', ts_utc) AS date_hour, count(*) AS messages, count(DISTINCT vin) AS vehicles
FROM silver GROUP BY 1"""

HWM_MISSED = f"""WITH {BRONZE_CTE},
b AS (SELECT batch_id, count(*) AS landed, max(ts_utc) AS bmax FROM bronze GROUP BY 1),
m AS (SELECT batch_id, landed, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b)
SELECT m.batch_id, m.landed,
       count(*) FILTER (WHERE m.mark IS NOT NULL AND r.ts_utc <= m.mark - INTERVAL 1 HOUR) AS missed
FROM m JOIN bronze r USING (batch_id) GROUP BY m.batch_id, m.landed"""

REPLAY_COUNTS = f"""WITH {SILVER_STEPS_CTE},
ids AS (SELECT DISTINCT batch_id AS upto FROM telemetry_messages),
pre AS (SELECT ids.upto, s.* FROM ids JOIN steps s ON s.batch_id <= ids.upto),
kept AS (SELECT * FROM pre QUALIFY row_number() OVER (PARTITION BY upto, vin, timestamp ORDER BY ingest_seq DESC) = 1),
hourly AS (SELECT upto, date_trunc('hour', ts_utc) AS h, vin FROM kept WHERE velocity IS NOT NULL GROUP BY ALL),
per_hour AS (SELECT upto, h, least(count(*), 10) AS n FROM hourly GROUP BY ALL)
SELECT ids.upto AS batch_id,
       (SELECT count(*) FROM bronze b WHERE b.batch_id <= ids.upto) AS bronze_rows,
       (SELECT count(*) FROM kept k WHERE k.upto = ids.upto) AS silver_rows,
       (SELECT count(DISTINCT vin) FROM kept k WHERE k.upto = ids.upto) AS gold_rows,
       (SELECT coalesce(sum(n), 0) FROM per_hour p WHERE p.upto = ids.upto) AS report_rows
FROM ids"""

FEED_DISORDER = f"""WITH {BRONZE_CTE},
pairs AS (
  SELECT b.batch_id, count(*) AS inversions FROM bronze b JOIN bronze a ON a.ingest_seq < b.ingest_seq AND a.timestamp > b.timestamp
  GROUP BY 1
),
per_batch AS (SELECT batch_id, count(*) AS messages, min(timestamp) AS least, max(timestamp) AS greatest FROM bronze GROUP BY 1),
marks AS (SELECT *, max(greatest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM per_batch)
SELECT batch_id, messages, coalesce(inversions, 0) AS inversions, greatest(coalesce(mark - least, 0), 0) AS max_delay_ms
FROM marks LEFT JOIN pairs USING (batch_id)"""

POSITION_JUMPS = f"""WITH {SILVER_CTE},
placed AS (
  SELECT vin, timestamp AS t, radians(latitude) AS lat, radians(longitude) AS lon FROM silver
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
moves AS (
  SELECT vin, t - lag(t) OVER w AS ms, lat, lon, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM placed WINDOW w AS (PARTITION BY vin ORDER BY t)
),
speeds AS (
  SELECT vin, 2 * 6371.0 * asin(sqrt(least(1.0, sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2)))
              / (ms / 3600000.0) AS kmh
  FROM moves WHERE ms IS NOT NULL
)
SELECT vin, count(*) AS moves, count(*) FILTER (kmh > 300) AS impossible_moves, max(kmh) AS max_kmh FROM speeds GROUP BY vin"""

STATE_PERIODS = f"""WITH {SILVER_CTE},
known AS (
  SELECT vin, ts_utc, last_value(frontLeftDoorState IGNORE NULLS) OVER w AS door, last_value(wipersState IGNORE NULLS) OVER w AS wipers
  FROM silver WINDOW w AS (PARTITION BY vin ORDER BY ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
changes AS (
  SELECT * FROM known WINDOW w AS (PARTITION BY vin ORDER BY ts_utc)
  QUALIFY row_number() OVER w = 1 OR door IS DISTINCT FROM lag(door) OVER w OR wipers IS DISTINCT FROM lag(wipers) OVER w
)
SELECT vin, ts_utc AS valid_from, lead(ts_utc) OVER (PARTITION BY vin ORDER BY ts_utc) AS valid_to,
       door AS front_left_door_state, wipers AS wipers_state
FROM changes"""


def gold_of(gear: str) -> str:
    """The last states if the gear were read from ``gear``."""
    steps = f"{SILVER_CTE}, {GOLD_CTE}".replace("SELECT *, CASE WHEN gearPosition = 'NEUTRAL'", f"SELECT *, CASE WHEN {gear} = 'NEUTRAL'", 1)
    return f"(WITH {steps} SELECT * FROM gold)"


NULL_GEAR_PREVIEW = f"""WITH old AS {gold_of('gearPosition')}, new AS {gold_of("coalesce(gearPosition, 'NEUTRAL')")}
SELECT new.vin, CASE WHEN old.vin IS NULL THEN 'new' ELSE 'changed' END AS change,
       old.last_reported_timestamp AS reported_before, new.last_reported_timestamp AS reported_after,
       old.front_left_door_state AS door_before, new.front_left_door_state AS door_after,
       old.wipers_state AS wipers_before, new.wipers_state AS wipers_after
FROM new LEFT JOIN old USING (vin)
WHERE old.vin IS NULL OR row(new.last_reported_timestamp, new.front_left_door_state, new.wipers_state)
      IS DISTINCT FROM row(old.last_reported_timestamp, old.front_left_door_state, old.wipers_state)"""

LAST_STATE_CHANGES = f"""WITH {SILVER_STEPS_CTE},
ids AS (SELECT DISTINCT batch_id AS upto FROM telemetry_messages),
kept AS (
  SELECT ids.upto, steps.* FROM ids JOIN steps ON steps.batch_id <= ids.upto
  QUALIFY row_number() OVER (PARTITION BY upto, vin, timestamp ORDER BY ingest_seq DESC) = 1
),
states AS (
  SELECT upto, vin, max(ts_utc) AS last_reported_timestamp,
         arg_max(frontLeftDoorState, ts_utc) FILTER (frontLeftDoorState IS NOT NULL) AS front_left_door_state,
         arg_max(wipersState, ts_utc) FILTER (wipersState IS NOT NULL) AS wipers_state
  FROM kept GROUP BY ALL
),
steps_of_vin AS (
  SELECT *, row(last_reported_timestamp, front_left_door_state, wipers_state) AS now, lag(now) OVER w AS before, row_number() OVER w AS n
  FROM states WINDOW w AS (PARTITION BY vin ORDER BY upto)
)
SELECT upto AS batch_id, vin, CASE WHEN n = 1 THEN 'new' ELSE 'changed' END AS change,
       last_reported_timestamp, front_left_door_state, wipers_state
FROM steps_of_vin WHERE n = 1 OR now IS DISTINCT FROM before"""
