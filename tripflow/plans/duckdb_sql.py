"""What the jobs return, stated as DuckDB SQL over the same tables.

Each constant is a single query over tables registered as views under their
names (``raw_trips_zoned``, ``number_messages``...).  They restate the jobs'
rules in another engine, so tests can compare the Spark jobs with them row
for row.  Job parameters are the jobs' defaults.  The lenient casts repeat
for many columns, so their SQL is produced by the small template functions
below.
"""

from __future__ import annotations

from tripflow import schemas
from tripflow.functions import casts
from tripflow.sources import raw_trips

# ---------------------------------------------------------------- templates


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _date(x: str) -> str:
    t = f"trim({x})"
    return (f"CASE WHEN regexp_matches({t}, '{casts.DATE_PREFIX_PATTERN}') AND substr({t}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END")


def _ts(x: str) -> str:
    t = f"trim({x})"
    return (f"CASE WHEN regexp_matches({t}, '{casts.DATETIME_PATTERN}') AND substr({t}, 1, 4) <> '0000' "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")


def _int(x: str) -> str:
    t = f"trim({x})"
    whole = f"regexp_extract({t}, '^[+-]?[0-9]*')"
    return (f"CASE WHEN regexp_matches({t}, '{casts.DECIMAL_PATTERN}') THEN "
            f"TRY_CAST(CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS INTEGER) END")


def _float(x: str, to: str = "FLOAT") -> str:
    t = f"trim({x})"
    return f"CASE WHEN regexp_matches({t}, '{casts.NUMBER_PATTERN}') THEN TRY_CAST({t} AS {to}) END"


def _lake_expr(c: str, timed: bool = False) -> str:
    if c in schemas.DATE_COLUMNS:
        return (_ts if timed else _date)(c)
    if c in schemas.INT_COLUMNS:
        return _int(c)
    if c in schemas.FLOAT_COLUMNS:
        return _float(c)
    return c


def _typed(timed: bool = False, extra: str = "") -> str:
    cols = [f"{_lake_expr(c, timed)} AS {c}" for c in schemas.TRIP_COLUMNS + schemas.ZONE_COLUMNS]
    return ",\n  ".join(cols + ["with_areas"]) + extra


_NULL = "CAST(NULL AS VARCHAR)"

_LEGACY = (
    "SELECT " + ", ".join(
        "surcharge AS extra" if c == "extra" else "'0' AS improvement_surcharge" if c == "improvement_surcharge" else c
        for c in schemas.TRIP_COLUMNS
    ) + f", {_NULL} AS PULocationID, {_NULL} AS DOLocationID, false AS with_areas{{keep}} FROM raw_trips_legacy"
)
_POSITIONAL = (
    "SELECT " + ", ".join(f'"{r}" AS {c}' for r, c in zip(schemas.POSITIONAL_COLUMNS, schemas.TRIP_COLUMNS))
    + f", {_NULL} AS PULocationID, {_NULL} AS DOLocationID, false AS with_areas{{keep}} FROM raw_trips_positional"
)
_ZONED_SOURCE = {v: k for k, v in schemas.ZONED_RENAMES.items()}
_ZONED = (
    "SELECT " + ", ".join(
        f"{_NULL} AS {c}" if c in schemas.COORDINATE_COLUMNS else f'"{_ZONED_SOURCE.get(c, c)}" AS {c}'
        for c in schemas.TRIP_COLUMNS
    ) + ", PULocationID, DOLocationID, true AS with_areas{keep} FROM raw_trips_zoned"
)


def _layout(layout: str, keep: str = "") -> str:
    return {"A": _LEGACY, "B": _POSITIONAL, "C": _ZONED}[layout].format(keep=keep)


_UNION = " UNION ALL ".join(
    f"SELECT '{k}' AS layout, * FROM ({_layout(k, ', source_file')})" for k in ("A", "B", "C")
)
_LOADED = " OR ".join(
    f"(layout = '{k}' AND source_file IN ({_q(raw_trips.layout_file_names(k))}))" for k in ("A", "B", "C")
)


def _lake(timed: bool = False) -> str:
    return f"SELECT {_typed(timed)} FROM ({_UNION}) WHERE {_LOADED}"


def _timed_zoned(extra: str = "") -> str:
    return f"SELECT {_typed(True, extra)} FROM ({_layout('C')})"


_LAKE_COLUMNS = ", ".join(schemas.LAKE_COLUMNS)

# ------------------------------------------------------------ lake queries

NORMALIZE_LEGACY_TRIPS_SQL = _layout("A")
NORMALIZE_POSITIONAL_TRIPS_SQL = _layout("B")
NORMALIZE_ZONED_TRIPS_SQL = _layout("C")
UNION_TRIP_LAYOUTS_SQL = _UNION
CAST_TRIP_VALUES_SQL = f"SELECT {_typed()} FROM ({_UNION})"
LOAD_TRIP_LAKE_SQL = _lake()
LAKE_WITH_TIMES_SQL = _lake(timed=True)
ZONED_TRIPS_SQL = f"SELECT * FROM ({_lake()}) WHERE with_areas"
SCAN_TRIP_MONTHS_SQL = (
    f"SELECT * FROM raw_trips_zoned WHERE source_file IN ({_q(raw_trips.month_file_names('2016-07', '2018-12'))})"
)
RELOAD_TRIP_MONTH_SQL = (
    f"SELECT {_typed()}, '2018-06' AS file_month FROM ({_layout('C', ', source_file')}) "
    f"WHERE source_file = 'yellow_2018-06.csv'"
)
FIRST_TRIP_ROWS_SQL = (
    "SELECT * FROM raw_trips_zoned WHERE source_file = 'yellow_2018-01.csv' ORDER BY "
    + ", ".join(f'"{c}" NULLS FIRST' for c in schemas.ZONED_COLUMNS) + " LIMIT 1000000"
)

TRIP_CAST_FAILURES_SQL = (
    f"WITH n AS (SELECT * FROM ({_UNION}) WHERE {_LOADED}), f AS ("
    + " UNION ALL ".join(
        f"SELECT source_file, '{c}' AS \"column\", {c} AS raw FROM n "
        f"WHERE {c} IS NOT NULL AND trim({c}) <> '' AND ({_lake_expr(c)}) IS NULL"
        for c in schemas.CAST_COLUMNS
    )
    + ") SELECT source_file, \"column\", CAST(count(*) AS BIGINT) AS failures, min(raw) AS example "
      "FROM f GROUP BY source_file, \"column\""
)

LAKE_LOAD_AUDIT_SQL = f"""
WITH g AS (
  SELECT *, count(*) AS n FROM ({_UNION}) GROUP BY ALL
), f AS (
  SELECT layout, source_file, n, ({_LOADED}) AS loaded,
         ({_date('pickup_datetime')}) AS pickup
  FROM g
)
SELECT layout, source_file,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN loaded THEN n ELSE 0 END) AS BIGINT) AS loaded,
  CAST(sum(CASE WHEN loaded AND pickup IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_pickup,
  CAST(sum(CASE WHEN loaded AND pickup IS NOT NULL
                 AND strftime(pickup, '%Y-%m') <> regexp_extract(source_file, '^yellow_([0-9]{{4}}-[0-9]{{2}})\\.csv$', 1)
            THEN n ELSE 0 END) AS BIGINT) AS off_month,
  CAST(count(*) AS BIGINT) AS distinct_rows
FROM f GROUP BY layout, source_file
"""

LATE_TRIP_ROWS_SQL = f"""
SELECT layout, source_file, file_month, pickup_date, raw_pickup, vendor_id, PULocationID, DOLocationID,
       CAST((year(pickup_date) * 12 + month(pickup_date))
            - (CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER)) AS INTEGER)
         AS months_off
FROM (
  SELECT layout, source_file, substr(source_file, 8, 7) AS file_month, ({_date('pickup_datetime')}) AS pickup_date,
         pickup_datetime AS raw_pickup, vendor_id, PULocationID, DOLocationID
  FROM ({_UNION}) WHERE {_LOADED}
) WHERE pickup_date IS NOT NULL AND strftime(pickup_date, '%Y-%m') <> file_month
"""

LAKE_MONTH_SUMMARY_SQL = f"""
SELECT file_month, CAST(count(*) AS BIGINT) AS trips,
       sum(CAST(fare_amount AS DOUBLE)) AS total_fare, sum(CAST(tip_amount AS DOUBLE)) AS total_tips,
       avg(CAST(trip_distance AS DOUBLE)) AS mean_distance,
       avg(CASE WHEN pickup_datetime IS NULL THEN 1.0 ELSE 0.0 END) AS null_pickup_share
FROM (SELECT {_typed(extra=', substr(source_file, 8, 7) AS file_month')}
      FROM ({_UNION}) WHERE {_LOADED})
GROUP BY file_month
"""

# ----------------------------------------------------------- zone activity

_ENDPOINTS = (
    f"SELECT pickup_datetime AS date, PULocationID AS area_id, 'num_pickup' AS type FROM ({ZONED_TRIPS_SQL}) "
    f"UNION ALL SELECT dropoff_datetime AS date, DOLocationID AS area_id, 'num_dropoff' AS type FROM ({ZONED_TRIPS_SQL})"
)
TRIP_ENDPOINTS_SQL = _ENDPOINTS
ENDPOINT_COUNTS_SQL = (
    f"SELECT date, area_id, type, CAST(count(*) AS BIGINT) AS count FROM ({_ENDPOINTS}) GROUP BY date, area_id, type"
)


def _pivot(endpoints: str) -> str:
    return (
        "SELECT date, area_id, "
        "CAST(sum(CASE WHEN type = 'num_dropoff' THEN 1 END) AS BIGINT) AS num_dropoff, "
        "CAST(sum(CASE WHEN type = 'num_pickup' THEN 1 END) AS BIGINT) AS num_pickup "
        f"FROM ({endpoints}) GROUP BY date, area_id"
    )


DAILY_AREAS_SQL = _pivot(_ENDPOINTS)

_TIMED_ZONED_LAKE = f"SELECT * FROM ({_lake(timed=True)}) WHERE with_areas"
ZONE_HOUR_PROFILE_SQL = f"""
SELECT area_id, hour,
       CAST(count(CASE WHEN type = 'num_pickup' THEN 1 END) AS BIGINT) AS num_pickup,
       CAST(count(CASE WHEN type = 'num_dropoff' THEN 1 END) AS BIGINT) AS num_dropoff
FROM (
  SELECT PULocationID AS area_id, hour(pickup_datetime) AS hour, 'num_pickup' AS type FROM ({_TIMED_ZONED_LAKE})
  UNION ALL
  SELECT DOLocationID, hour(dropoff_datetime), 'num_dropoff' FROM ({_TIMED_ZONED_LAKE})
) GROUP BY area_id, hour
"""


def daily_areas_through_sql(month: str) -> str:
    """``daily_areas`` over the layout C export files up to ``month``."""
    files = _q(raw_trips.month_file_names(schemas.LAYOUT_MONTHS["C"][0], month))
    lake = f"SELECT {_typed(extra=', source_file')} FROM ({_layout('C', ', source_file')}) WHERE source_file IN ({files})"
    ends = (f"SELECT pickup_datetime AS date, PULocationID AS area_id, 'num_pickup' AS type FROM ({lake}) "
            f"UNION ALL SELECT dropoff_datetime, DOLocationID, 'num_dropoff' FROM ({lake})")
    return _pivot(ends)


# ------------------------------------------------------- durations, model

_DURATION = "CAST(((epoch(dropoff_datetime) - epoch(pickup_datetime)) % 86400 + 86400) % 86400 AS BIGINT)"
_ELAPSED = "CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS BIGINT)"
TRIP_DURATIONS_SQL = f"SELECT *, {_DURATION} AS duration, {_ELAPSED} AS elapsed_seconds FROM ({_timed_zoned()})"
CLOCK_PARTS_SQL = (
    "SELECT *, hour(pickup_datetime) AS pickup_hour, minute(pickup_datetime) AS pickup_minute, "
    "second(pickup_datetime) AS pickup_second, hour(dropoff_datetime) AS dropoff_hour, "
    "minute(dropoff_datetime) AS dropoff_minute, second(dropoff_datetime) AS dropoff_second "
    f"FROM ({_timed_zoned()})"
)
SHARED_RIDE_POTENTIAL_SQL = f"""
WITH t AS (
  SELECT PULocationID, DOLocationID, CAST(floor(epoch(pickup_datetime)) AS BIGINT) AS start FROM ({TRIP_DURATIONS_SQL})
  WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), gaps AS (
  SELECT *, start - lag(start) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY start) AS gap FROM t
), runs AS (
  SELECT *, count(*) FILTER (WHERE gap > 600) OVER (
    PARTITION BY PULocationID, DOLocationID ORDER BY start RANGE UNBOUNDED PRECEDING) AS run FROM gaps
), sizes AS (SELECT PULocationID, DOLocationID, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_rides
FROM sizes GROUP BY ALL
"""
PLAUSIBLE_TRIPS_SQL = f"SELECT * FROM ({TRIP_DURATIONS_SQL}) WHERE duration > 60 AND duration < 3600"

_TRAINING_BASE = (
    f"SELECT {_float('trip_distance', 'DOUBLE')} AS trip_distance, {_int('PULocationID')} AS PULocationID, "
    f"{_int('DOLocationID')} AS DOLocationID, {_ts('pickup_datetime')} AS pickup_datetime, "
    f"{_ts('dropoff_datetime')} AS dropoff_datetime FROM ({_layout('C')})"
)
TRAINING_TABLE_SQL = f"""
SELECT trip_distance, PULocationID, DOLocationID,
       hour(pickup_datetime) AS pickup_hour, minute(pickup_datetime) AS pickup_minute,
       second(pickup_datetime) AS pickup_second, {_DURATION} AS duration
FROM ({_TRAINING_BASE})
WHERE {_DURATION} > 60 AND {_DURATION} < 3600
  AND trip_distance IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND pickup_datetime IS NOT NULL
"""
MEAN_PREDICTOR_MAE_SQL = f"""
WITH t AS ({TRAINING_TABLE_SQL}), m AS (SELECT avg(duration) AS mean_duration FROM t)
SELECT CAST(count(*) AS BIGINT) AS rows, (SELECT mean_duration FROM m) AS mean_duration,
       avg(abs(duration - (SELECT mean_duration FROM m))) AS mae
FROM t
"""
MEAN_ABSOLUTE_ERROR_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, avg(abs(duration - (120.0 + 150.0 * trip_distance))) AS mae
FROM ({TRAINING_TABLE_SQL})
"""

# --------------------------------------------------------------- run store

LATEST_RUN_SQL = (
    "SELECT experiment, run_id, timezone('UTC', start_time) AS start_time, params, metrics, model_path "
    "FROM model_runs WHERE experiment = 'duration-rf' ORDER BY start_time DESC, run_id ASC LIMIT 1"
)
METRIC_HISTORY_SQL = (
    "SELECT run_id, experiment, timezone('UTC', start_time) AS start_time, 'mae' AS key, metrics['mae'] AS value FROM model_runs "
    "WHERE metrics IS NOT NULL AND map_contains(metrics, 'mae')"
)


def _strict_int(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{casts.INTEGER_PATTERN}') THEN TRY_CAST({x} AS INTEGER) END"


RUN_TABLE_SQL = f"""
SELECT run_id, experiment, timezone('UTC', start_time) AS start_time,
       {_strict_int("CASE WHEN params IS NOT NULL AND map_contains(params, 'n_estimators') THEN params['n_estimators'] END")} AS n_estimators,
       {_strict_int("CASE WHEN params IS NOT NULL AND map_contains(params, 'max_depth') THEN params['max_depth'] END")} AS max_depth,
       CASE WHEN map_contains(metrics, 'mae') THEN metrics['mae'] END AS mae,
       model_path IS NOT NULL AS has_model
FROM model_runs
"""

RUN_SETTINGS_SUMMARY_SQL = f"""
SELECT experiment, n_estimators, max_depth, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(mae) AS BIGINT) AS scored_runs, min(mae) AS best_mae, avg(mae) AS mean_mae,
       max(start_time) AS latest_start
FROM ({RUN_TABLE_SQL}) GROUP BY experiment, n_estimators, max_depth
"""

# ---------------------------------------------------------------- messages

_TEXT = "try(decode(value))"
_NUMBER = (
    f"CASE WHEN regexp_matches(regexp_replace({_TEXT}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), "
    f"'{casts.INTEGER_PATTERN}') THEN TRY_CAST(regexp_replace({_TEXT}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS BIGINT) END"
)
JSON_NUMBERS_SQL = f"SELECT partition, \"offset\", timezone('UTC', timestamp) AS timestamp, {_NUMBER} AS number FROM number_messages"
ROLLING_SUM_SQL = f"""
WITH d AS (SELECT DISTINCT partition, "offset", {_NUMBER} AS number FROM number_messages)
SELECT partition, "offset", number,
       CAST(coalesce(sum(number) OVER (PARTITION BY partition ORDER BY "offset"
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS rolling_sum
FROM d
"""
ROLLING_SUM_STREAM_SQL = ROLLING_SUM_SQL
_TOPICS = "SELECT * FROM trip_messages UNION ALL SELECT * FROM text_messages UNION ALL SELECT * FROM number_messages"
DEDUPE_MESSAGES_SQL = (
    f"SELECT DISTINCT key, value, topic, partition, \"offset\", timezone('UTC', timestamp) AS timestamp FROM ({_TOPICS})"
)
COMMITTED_OFFSETS_SQL = f"""
SELECT topic, partition, CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset, max("offset") + 1 AS next_offset,
       timezone('UTC', min(timestamp)) AS first_time, timezone('UTC', max(timestamp)) AS last_time
FROM ({_TOPICS}) GROUP BY topic, partition
"""
MESSAGE_LOG_SQL = f"""
SELECT partition, "offset",
       strftime(timezone('UTC', timestamp), '%d/%m/%Y %H:%M:%S') || ' : ' || {_TEXT}
       || ' (offset ' || CAST("offset" AS VARCHAR) || ')' AS line
FROM text_messages
"""


def _json_int(doc: str, path: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS INTEGER) END")


def _json_number(doc: str, path: str, to: str) -> str:
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS {to}) END")


def _event_fields(doc: str) -> str:
    out = []
    for name, dtype in schemas.EVENT_FIELDS:
        path = f"$.{name}"
        t = dtype.simpleString()
        if t == "string":
            out.append(f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END AS {name}")
        elif t == "int":
            out.append(f"{_json_int(doc, path)} AS {name}")
        else:
            out.append(f"{_json_number(doc, path, 'FLOAT')} AS {name}")
    return ", ".join(out)


_HAS_EVENT_KEYS = " AND ".join(f"list_contains(json_keys(doc), '{n}')" for n in schemas.EVENT_COLUMNS)
_DECODED = f"""
SELECT partition, "offset", timezone('UTC', timestamp) AS timestamp, {_event_fields('doc')}
FROM (SELECT DISTINCT partition, "offset", timestamp, {_TEXT} AS doc FROM trip_messages)
WHERE doc IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT' AND {_HAS_EVENT_KEYS}
"""
DECODE_TRIP_MESSAGES_SQL = _DECODED
TRIP_MESSAGE_REJECTS_SQL = f"""
SELECT partition, "offset", reason FROM (
  SELECT partition, "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN doc IS NULL THEN 'invalid_utf8'
              WHEN NOT json_valid(doc) THEN 'invalid_json'
              WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
              WHEN NOT ({_HAS_EVENT_KEYS}) THEN 'missing_fields' END AS reason
  FROM (SELECT DISTINCT partition, "offset", value, {_TEXT} AS doc FROM trip_messages)
) WHERE reason IS NOT NULL
"""
TRIP_MESSAGES_TO_LAKE_SQL = f"""
SELECT vendor_id,
       CAST(to_timestamp(pickup_datetime) AT TIME ZONE 'UTC' AS DATE) AS pickup_datetime,
       CAST(to_timestamp(dropoff_datetime) AT TIME ZONE 'UTC' AS DATE) AS dropoff_datetime,
       passenger_count, trip_distance, CAST(rate_code AS VARCHAR) AS rate_code,
       CAST(NULL AS VARCHAR) AS store_and_fwd_flag,
       CAST(NULL AS FLOAT) AS pickup_longitude, CAST(NULL AS FLOAT) AS pickup_latitude,
       CAST(NULL AS FLOAT) AS dropoff_longitude, CAST(NULL AS FLOAT) AS dropoff_latitude,
       CAST(payment_type AS FLOAT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, PULocationID, DOLocationID, true AS with_areas
FROM ({_DECODED})
"""
ZONE_DAY_ACTIVITY_STREAM_SQL = _pivot(
    f"SELECT pickup_datetime AS date, PULocationID AS area_id, 'num_pickup' AS type FROM ({TRIP_MESSAGES_TO_LAKE_SQL}) "
    f"UNION ALL SELECT dropoff_datetime, DOLocationID, 'num_dropoff' FROM ({TRIP_MESSAGES_TO_LAKE_SQL})"
)

# ------------------------------------------------------------------ replay

_ANCHOR = "epoch(TIMESTAMP '2024-01-01 14:18:39')"
_DAY = "epoch(TIMESTAMP '2024-01-01 00:00:00')"
_SOD = "CAST(((epoch(dropoff_datetime) % 86400) + 86400) % 86400 AS BIGINT)"


def _events(source: str, dropoff_epoch: str) -> str:
    """Event fields of trips (with ``duration``) whose drop-off moves to ``dropoff_epoch``."""
    return f"""
SELECT vendor_id,
       CAST({dropoff_epoch} - duration AS INTEGER) AS pickup_datetime,
       CAST({dropoff_epoch} AS INTEGER) AS dropoff_datetime,
       passenger_count, trip_distance, {_int('rate_code')} AS rate_code,
       TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       PULocationID, DOLocationID
FROM ({source})
"""


TRIPS_AT_CLOCK_SQL = (
    f"SELECT * FROM ({_timed_zoned()}) WHERE dropoff_datetime IS NOT NULL "
    f"AND ((({_SOD} - 51519) % 86400) + 86400) % 86400 < 1"
)
REBASE_TRIPS_SQL = f"""
SELECT vendor_id, to_timestamp({_ANCHOR} - duration) AT TIME ZONE 'UTC' AS pickup_datetime,
       to_timestamp({_ANCHOR}) AT TIME ZONE 'UTC' AS dropoff_datetime,
       {", ".join(c for c in schemas.LAKE_COLUMNS[3:])}, duration
FROM ({TRIP_DURATIONS_SQL}) WHERE duration IS NOT NULL
"""
TRIP_EVENTS_SQL = _events(f"SELECT * FROM ({TRIP_DURATIONS_SQL}) WHERE duration IS NOT NULL", _ANCHOR)
TRIP_EVENT_STREAM_SQL = _events(
    f"SELECT *, {_SOD} AS sod FROM ({TRIP_DURATIONS_SQL}) WHERE duration IS NOT NULL", f"{_DAY} + sod"
)
TRIP_REPLAY_HOUR_SQL = _events(
    f"SELECT *, {_SOD} AS sod FROM ({TRIP_DURATIONS_SQL}) WHERE duration IS NOT NULL "
    f"AND ((({_SOD} - 50400) % 86400) + 86400) % 86400 < 3600",
    f"{_DAY} + sod + CASE WHEN sod < 50400 THEN 86400 ELSE 0 END",
)


def current_trip_events_sql(now_epoch: int, seconds: int = 1) -> str:
    """Events of the publishing tick at ``now_epoch`` (whole UTC seconds)."""
    at = now_epoch % 86400
    return _events(
        f"SELECT * FROM ({TRIP_DURATIONS_SQL}) WHERE duration IS NOT NULL AND dropoff_datetime IS NOT NULL "
        f"AND ((({_SOD} - {at}) % 86400) + 86400) % 86400 < {seconds}",
        str(now_epoch),
    )


# ---------------------------------------------------------------- requests

_REQ = f"""
SELECT request_id, body,
       body IS NOT NULL AND json_valid(body) AS valid,
       CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS kind
FROM duration_requests
"""
VALIDATE_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN kind = 'OBJECT' AND list_contains(json_keys(body), 'trips') THEN 200 ELSE 400 END AS status,
       CASE WHEN NOT valid THEN 'Body is not a JSON document.'
            WHEN kind <> 'OBJECT' THEN 'Body is not a JSON object.'
            WHEN NOT list_contains(json_keys(body), 'trips') THEN 'Missing fields.' END AS error
FROM ({_REQ})
"""


def _trip_features(e: str) -> str:
    return ", ".join(
        [f"{_json_number(e, '$.trip_distance', 'DOUBLE')} AS trip_distance"]
        + [f"{_json_int(e, '$.' + n)} AS {n}" for n in schemas.FEATURES[1:]]
    )


_ARRAYS = f"""
SELECT request_id, json_extract(body, '$.trips[*]') AS trips
FROM ({_REQ})
WHERE kind = 'OBJECT' AND list_contains(json_keys(body), 'trips') AND json_type(body, '$.trips') = 'ARRAY'
"""
REQUEST_TRIPS_SQL = f"""
SELECT request_id, CAST(position AS INTEGER) AS position, {_trip_features('e')}
FROM (SELECT request_id, generate_subscripts(trips, 1) - 1 AS position, unnest(trips) AS e FROM ({_ARRAYS}))
"""
_BAD = " OR ".join(
    ["json_type(e) <> 'OBJECT'", f"({_json_number('e', '$.trip_distance', 'DOUBLE')}) IS NULL"]
    + [f"({_json_int('e', '$.' + n)}) IS NULL" for n in schemas.FEATURES[1:]]
)
REQUEST_REJECTS_SQL = f"""
WITH r AS ({_REQ}),
bad AS (
  SELECT request_id, CAST(count(*) AS INTEGER) AS bad_trips
  FROM (SELECT request_id, unnest(trips) AS e FROM ({_ARRAYS}))
  WHERE {_BAD}
  GROUP BY request_id
),
reasons AS (
  SELECT r.request_id,
    CASE WHEN NOT r.valid THEN 'invalid_json'
         WHEN r.kind <> 'OBJECT' THEN 'not_object'
         WHEN NOT list_contains(json_keys(r.body), 'trips') THEN 'missing_trips'
         WHEN json_type(r.body, '$.trips') IS DISTINCT FROM 'ARRAY' THEN 'trips_not_list'
         WHEN bad.bad_trips > 0 THEN 'bad_trip' END AS reason,
    bad.bad_trips
  FROM r LEFT JOIN bad ON r.request_id = bad.request_id
)
SELECT request_id, reason, CASE WHEN reason = 'bad_trip' THEN bad_trips END AS bad_trips
FROM reasons WHERE reason IS NOT NULL
"""

# Every query with an exact statement, by job name.
BY_QUERY = {
    "normalize_legacy_trips": NORMALIZE_LEGACY_TRIPS_SQL,
    "normalize_positional_trips": NORMALIZE_POSITIONAL_TRIPS_SQL,
    "normalize_zoned_trips": NORMALIZE_ZONED_TRIPS_SQL,
    "union_trip_layouts": UNION_TRIP_LAYOUTS_SQL,
    "cast_trip_values": CAST_TRIP_VALUES_SQL,
    "load_trip_lake": LOAD_TRIP_LAKE_SQL,
    "lake_with_times": LAKE_WITH_TIMES_SQL,
    "zoned_trips": ZONED_TRIPS_SQL,
    "scan_trip_months": SCAN_TRIP_MONTHS_SQL,
    "reload_trip_month": RELOAD_TRIP_MONTH_SQL,
    "first_trip_rows": FIRST_TRIP_ROWS_SQL,
    "trip_cast_failures": TRIP_CAST_FAILURES_SQL,
    "lake_load_audit": LAKE_LOAD_AUDIT_SQL,
    "late_trip_rows": LATE_TRIP_ROWS_SQL,
    "lake_month_summary": LAKE_MONTH_SUMMARY_SQL,
    "zone_hour_profile": ZONE_HOUR_PROFILE_SQL,
    "trip_endpoints": TRIP_ENDPOINTS_SQL,
    "endpoint_counts": ENDPOINT_COUNTS_SQL,
    "daily_areas": DAILY_AREAS_SQL,
    "trip_durations": TRIP_DURATIONS_SQL,
    "clock_parts": CLOCK_PARTS_SQL,
    "plausible_trips": PLAUSIBLE_TRIPS_SQL,
    "shared_ride_potential": SHARED_RIDE_POTENTIAL_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "mean_predictor_mae": MEAN_PREDICTOR_MAE_SQL,
    "mean_absolute_error": MEAN_ABSOLUTE_ERROR_SQL,
    "json_numbers": JSON_NUMBERS_SQL,
    "rolling_sum": ROLLING_SUM_SQL,
    "rolling_sum_stream": ROLLING_SUM_STREAM_SQL,
    "dedupe_messages": DEDUPE_MESSAGES_SQL,
    "committed_offsets": COMMITTED_OFFSETS_SQL,
    "message_log": MESSAGE_LOG_SQL,
    "decode_trip_messages": DECODE_TRIP_MESSAGES_SQL,
    "trip_message_rejects": TRIP_MESSAGE_REJECTS_SQL,
    "trip_messages_to_lake": TRIP_MESSAGES_TO_LAKE_SQL,
    "zone_day_activity_stream": ZONE_DAY_ACTIVITY_STREAM_SQL,
    "trips_at_clock": TRIPS_AT_CLOCK_SQL,
    "rebase_trips": REBASE_TRIPS_SQL,
    "trip_events": TRIP_EVENTS_SQL,
    "trip_event_stream": TRIP_EVENT_STREAM_SQL,
    "trip_replay_hour": TRIP_REPLAY_HOUR_SQL,
}
