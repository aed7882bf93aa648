"""Reference SQL (DuckDB dialect) stating exactly what several jobs return.

Each constant is a self-contained query over the input tables registered as views under their
own names (green_trips, shooting_incidents, taxi_zones, zone_vertices). The test-suite runs
them in DuckDB and compares their rows with the Spark jobs. The SQL is written from the job
definitions, independently of the Spark code: DuckDB numbers weekdays from 0 on Sunday, sums
integers into HUGEINT, rounds when casting doubles to integers and orders NaN above every value,
so each of those is handled explicitly.
"""

from __future__ import annotations

from curbside.functions.geo import NY_LONG_ISLAND_FTUS


def _lcc_sql(x: str, y: str) -> tuple[str, str]:
    """Inverse Lambert conformal conic of EPSG:2263 feet as DuckDB expressions (lon, lat)."""
    p = NY_LONG_ISLAND_FTUS
    k = p.constants()
    n, a, big_f, rho0, e2 = k["n"], k["a"], k["F"], k["rho0"], k["e2"]
    xm = f"(({x}) - {p.false_easting!r}) * {p.unit_m!r}"
    dy = f"({rho0!r} - (({y}) - {p.false_northing!r}) * {p.unit_m!r})"
    rho = f"sqrt(({xm}) * ({xm}) + {dy} * {dy})"
    theta = f"atan2({xm}, {dy})"
    t = f"pow({rho} / {a * big_f!r}, {1.0 / n!r})"
    chi = f"(pi() / 2 - 2 * atan({t}))"
    e4, e6, e8 = e2**2, e2**3, e2**4
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    phi = f"({chi} + {c2!r} * sin(2 * {chi}) + {c4!r} * sin(4 * {chi}) + {c6!r} * sin(6 * {chi}) + {c8!r} * sin(8 * {chi}))"
    lon = f"(degrees({theta} / {n!r}) + {p.origin_lon!r})"
    lat = f"degrees({phi})"
    return lon, lat


def _nan(col: str) -> str:
    """NaN test that also catches NaN bit patterns DuckDB's isnan() can miss when reading Parquet."""
    return f"(isnan({col}) OR CAST({col} AS VARCHAR) IN ('nan', '-nan'))"


HOT = "7, 38, 52, 89, 113, 124, 147, 170, 196, 231"
# Eligible zones for the default hot zones of the study: pickups exclude the barred ones.
DEFAULT_PICKUPS = [38, 52, 89, 113, 147, 170, 196, 231]
DEFAULT_DROPOFFS = [7, 38, 52, 89, 113, 124, 147, 170, 196, 231]

STANDARD_TRIPS_SQL = """
SELECT
  TRY_CAST(VendorID AS BIGINT) AS vendorid,
  TRY_CAST(RatecodeID AS DOUBLE) AS ratecodeid,
  TRY_CAST(DOLocationID AS BIGINT) AS dolocationid,
  TRY_CAST(PULocationID AS BIGINT) AS pulocationid,
  lpep_pickup_datetime AS pickup_datetime,
  lpep_dropoff_datetime AS dropoff_datetime,
  trip_distance,
  TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
  store_and_fwd_flag,
  TRY_CAST(trunc(payment_type) AS BIGINT) AS payment_type,
  total_amount, fare_amount, tolls_amount, tip_amount, extra, mta_tax,
  congestion_surcharge, improvement_surcharge, ehail_fee, trip_type,
  CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
  CAST(lpep_dropoff_datetime AS DATE) AS dropoff_date,
  strftime(lpep_pickup_datetime, '%H:%M:%S') AS pickup_time,
  strftime(lpep_dropoff_datetime, '%H:%M:%S') AS dropoff_time,
  CAST(epoch(lpep_dropoff_datetime) AS BIGINT) - CAST(epoch(lpep_pickup_datetime) AS BIGINT) AS trip_time_seconds,
  CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS year,
  CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS month
FROM green_trips
"""

ZONE_FLAGS_SQL = f"""
SELECT LocationID AS location_id,
  (LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL AND service_zone IS NOT NULL) AS complete,
  (LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL AND service_zone IS NOT NULL)
    AND (contains(Zone, 'Airport') OR service_zone = 'Yellow Zone') AS barred,
  LocationID IN ({HOT}) AS hot
FROM taxi_zones
"""

ELIGIBLE_ZONES_SQL = f"""
SELECT location_id, barred, hot AND NOT barred AS pickup_ok, hot AS dropoff_ok
FROM ({ZONE_FLAGS_SQL})
"""


def _trip_tests(shifted: bool) -> dict[str, str]:
    pu = "pickup_datetime"
    hour = f"hour({pu})"
    weekday = f"(dayofweek({pu}) BETWEEN 1 AND 5)"
    if shifted:
        extra = f"(extra = 0.5 AND NOT (isnan(extra) OR CAST(extra AS VARCHAR) IN ('nan', '-nan')) AND {weekday} AND {hour} BETWEEN 16 AND 20)"
    else:
        extra = (
            f"((extra = 1 AND NOT (isnan(extra) OR CAST(extra AS VARCHAR) IN ('nan', '-nan')) AND ({hour} >= 20 OR {hour} < 6)) OR "
            f"(extra = 0.5 AND NOT (isnan(extra) OR CAST(extra AS VARCHAR) IN ('nan', '-nan')) AND {weekday} AND {hour} >= 16 AND {hour} < 20))"
        )
    tests = {
        "year": f"year({pu}) BETWEEN 2022 AND 2023",
        "vendor": "vendorid IN (1, 2)",
        "trip_type": "trip_type IN (1, 2) AND NOT (isnan(trip_type) OR CAST(trip_type AS VARCHAR) IN ('nan', '-nan'))",
        "ratecode": "ratecodeid BETWEEN 1 AND 6 AND NOT (isnan(ratecodeid) OR CAST(ratecodeid AS VARCHAR) IN ('nan', '-nan'))",
        "payment_type": "payment_type BETWEEN 1 AND 6",
        "distance": "trip_distance >= 0 AND NOT (isnan(trip_distance) OR CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'))",
        "fare": "fare_amount >= 0 AND NOT (isnan(fare_amount) OR CAST(fare_amount AS VARCHAR) IN ('nan', '-nan'))",
        "tolls": "tolls_amount >= 0 AND NOT (isnan(tolls_amount) OR CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan'))",
        "passengers": "passenger_count > 0",
        "duration": "trip_time_seconds >= 0",
        "extra": extra,
        "tip": "NOT (isnan(tip_amount) OR CAST(tip_amount AS VARCHAR) IN ('nan', '-nan')) AND (tip_amount = 0 OR (tip_amount > 0 AND payment_type = 1))",
        "mta_tax": "mta_tax = 0.5 AND NOT (isnan(mta_tax) OR CAST(mta_tax AS VARCHAR) IN ('nan', '-nan'))",
        "improvement_surcharge": "NOT (isnan(improvement_surcharge) OR CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan')) AND ((trip_type = 1 AND improvement_surcharge = 0.3) OR (trip_type = 2 AND improvement_surcharge = 0))",
        "pickup_zone": "pulocationid IN (SELECT location_id FROM elig WHERE pickup_ok)",
        "dropoff_zone": "dolocationid IN (SELECT location_id FROM elig WHERE dropoff_ok)",
    }
    if shifted:
        del tests["year"]
        tests["pickup_zone"] = (
            "pulocationid BETWEEN 1 AND 263 AND pulocationid NOT IN "
            "(SELECT location_id FROM elig WHERE complete AND NOT pickup_ok)"
        )
        tests["dropoff_zone"] = (
            "dolocationid BETWEEN 1 AND 263 AND dolocationid NOT IN "
            "(SELECT location_id FROM elig WHERE complete AND NOT dropoff_ok)"
        )
    return tests


def _where(tests: dict[str, str]) -> str:
    return " AND ".join(f"coalesce({t}, false)" for t in tests.values())


_ELIG = f"elig AS (SELECT location_id, complete, barred, hot AND NOT barred AS pickup_ok, hot AS dropoff_ok FROM ({ZONE_FLAGS_SQL}))"

CURATED_TRIPS_SQL = f"""
WITH std AS ({STANDARD_TRIPS_SQL}), {_ELIG}
SELECT pickup_date AS date, 1 AS taxi_count, pulocationid, dolocationid,
  dayofweek(pickup_datetime) + 1 AS day_of_week, hour(pickup_datetime) AS hour
FROM std
WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND tip_amount IS NOT NULL AND {_where(_trip_tests(False))}
"""

_AS_CODED_MONTHS = """
months AS (
  SELECT y, m FROM (
    SELECT DISTINCT CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS y,
                    CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS m
    FROM green_trips)
  WHERE y BETWEEN 2016 AND 2022
  ORDER BY y DESC, m DESC LIMIT 17)
"""

CURATED_TRIPS_AS_CODED_SQL = f"""
WITH base AS ({STANDARD_TRIPS_SQL}), {_AS_CODED_MONTHS}, {_ELIG},
shifted AS (
  SELECT * REPLACE (
    CAST(timezone('America/New_York', timezone('UTC', pickup_datetime)) AS TIMESTAMP) AS pickup_datetime,
    CAST(timezone('America/New_York', timezone('UTC', dropoff_datetime)) AS TIMESTAMP) AS dropoff_datetime)
  FROM base WHERE (year, month) IN (SELECT (y, m) FROM months)),
std AS (
  SELECT * REPLACE (
    CAST(pickup_datetime AS DATE) AS pickup_date,
    CAST(epoch(dropoff_datetime) AS BIGINT) - CAST(epoch(pickup_datetime) AS BIGINT) AS trip_time_seconds)
  FROM shifted)
SELECT pickup_date AS date, 1 AS taxi_count, pulocationid, dolocationid,
  dayofweek(pickup_datetime) + 1 AS day_of_week, hour(pickup_datetime) AS hour
FROM std
WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND tip_amount IS NOT NULL AND {_where(_trip_tests(True))}
"""

TRIP_RULE_VIOLATIONS_SQL = (
    f"WITH std AS ({STANDARD_TRIPS_SQL}), {_ELIG}, checks AS (SELECT year AS landing_year, month AS landing_month, "
    + ", ".join(f"coalesce({t}, false) AS ok_{name}" for name, t in _trip_tests(False).items())
    + " FROM std)\n"
    + "\nUNION ALL\n".join(
        f"SELECT landing_year AS year, landing_month AS month, '{name}' AS rule, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE NOT ok_{name}) AS BIGINT) AS failed FROM checks GROUP BY landing_year, landing_month"
        for name in _trip_tests(False)
    )
)

STANDARD_INCIDENTS_SQL = """
SELECT DISTINCT
  INCIDENT_KEY AS incident_key, OCCUR_DATE AS occur_date, OCCUR_TIME AS occur_time, BORO AS boro,
  LOC_OF_OCCUR_DESC AS loc_of_occur_desc, PRECINCT AS precinct, JURISDICTION_CODE AS jurisdiction_code,
  LOC_CLASSFCTN_DESC AS loc_classfctn_desc, LOCATION_DESC AS location_desc,
  STATISTICAL_MURDER_FLAG AS statistical_murder_flag, PERP_AGE_GROUP AS perp_age_group,
  PERP_SEX AS perp_sex, PERP_RACE AS perp_race, VIC_AGE_GROUP AS vic_age_group, VIC_SEX AS vic_sex,
  VIC_RACE AS vic_race, X_COORD_CD AS x_coord_cd, Y_COORD_CD AS y_coord_cd, Latitude AS latitude,
  Longitude AS longitude, Lon_Lat AS lon_lat,
  substr(OCCUR_DATE, 7, 4) AS year, substr(OCCUR_DATE, 1, 2) AS month, substr(OCCUR_DATE, 4, 2) AS day
FROM shooting_incidents
WHERE INCIDENT_KEY <> 'INCIDENT_KEY'
  AND regexp_full_match(substr(OCCUR_DATE, 7, 4), '[0-9]+')
  AND TRY_CAST(substr(OCCUR_DATE, 7, 4) AS INTEGER) >= 2016
"""

_VX, _VY = _lcc_sql("x", "y")

ZONE_CENTROIDS_SQL = f"""
WITH verts AS (SELECT location_id, ring, seq, {_VX} AS px, {_VY} AS py FROM zone_vertices),
org AS (SELECT location_id, min(px) AS ox, min(py) AS oy FROM verts GROUP BY location_id),
rel AS (SELECT v.location_id, ring, seq, px - ox AS u, py - oy AS v FROM verts v JOIN org USING (location_id)),
edges AS (
  SELECT location_id, u, v,
    coalesce(lead(u) OVER w, first_value(u) OVER w) AS u1,
    coalesce(lead(v) OVER w, first_value(v) OVER w) AS v1
  FROM rel WINDOW w AS (PARTITION BY location_id, ring ORDER BY seq)),
sums AS (
  SELECT location_id, sum(u * v1 - u1 * v) AS a2, sum((u + u1) * (u * v1 - u1 * v)) AS cx6,
    sum((v + v1) * (u * v1 - u1 * v)) AS cy6
  FROM edges GROUP BY location_id)
SELECT location_id,
  CASE WHEN a2 <> 0 THEN ox + cx6 / (3 * a2) END AS longitude,
  CASE WHEN a2 <> 0 THEN oy + cy6 / (3 * a2) END AS latitude
FROM sums JOIN org USING (location_id)
"""

_IX, _IY = _lcc_sql("xn", "yn")


def _numeric(col: str) -> str:
    v = f"TRY_CAST({col} AS DOUBLE)"
    return f"CASE WHEN NOT {_nan(v)} AND NOT isinf({v}) THEN {v} END"


REPROJECTED_INCIDENTS_SQL = f"""
SELECT incident_key, x_coord_cd, y_coord_cd, {_IX} AS longitude, {_IY} AS latitude
FROM (SELECT INCIDENT_KEY AS incident_key, X_COORD_CD AS x_coord_cd, Y_COORD_CD AS y_coord_cd,
             {_numeric("X_COORD_CD")} AS xn, {_numeric("Y_COORD_CD")} AS yn
      FROM shooting_incidents WHERE coalesce(INCIDENT_KEY <> 'INCIDENT_KEY', true))
"""


NEAREST_ZONE_INCIDENTS_SQL = f"""
WITH centroids AS ({ZONE_CENTROIDS_SQL}),
pts AS (SELECT row_number() OVER () AS rid, * FROM ({REPROJECTED_INCIDENTS_SQL})),
near AS (
  SELECT rid, location_id AS taxi_location_id FROM (
    SELECT p.rid, c.location_id,
      row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(pow(p.longitude - c.longitude, 2) + pow(p.latitude - c.latitude, 2)), c.location_id) AS rk
    FROM pts p, centroids c
    WHERE p.longitude IS NOT NULL AND p.latitude IS NOT NULL AND c.longitude IS NOT NULL)
  WHERE rk = 1)
SELECT incident_key, x_coord_cd, y_coord_cd, near.taxi_location_id
FROM pts LEFT JOIN near USING (rid)
"""

_TEXT_KEPT = [
    "incident_key", "occur_time", "boro", "precinct", "jurisdiction_code", "statistical_murder_flag",
    "vic_age_group", "vic_sex", "vic_race", "x_coord_cd", "y_coord_cd", "latitude", "longitude",
    "lon_lat", "year", "month", "day",
]
_PRESENT = " AND ".join(f"({c} IS NOT NULL AND {c} NOT IN ('(null)', 'UNKNOWN'))" for c in _TEXT_KEPT)

CLEANED_INCIDENTS_SQL = f"""
WITH std AS ({STANDARD_INCIDENTS_SQL}),
centroids AS ({ZONE_CENTROIDS_SQL}),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(occur_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                 THEN CAST(try_strptime(occur_date, '%m/%d/%Y') AS DATE) END AS d
  FROM std),
clean AS (
  SELECT *, {_numeric("x_coord_cd")} AS xn, {_numeric("y_coord_cd")} AS yn FROM parsed
  WHERE year(d) BETWEEN 2022 AND 2023 AND {_PRESENT}),
pts AS (SELECT row_number() OVER () AS rid, *, {_IX} AS plon, {_IY} AS plat FROM clean WHERE xn IS NOT NULL AND yn IS NOT NULL),
near AS (
  SELECT rid, location_id FROM (
    SELECT p.rid, c.location_id,
      row_number() OVER (PARTITION BY p.rid ORDER BY sqrt(pow(p.plon - c.longitude, 2) + pow(p.plat - c.latitude, 2)), c.location_id) AS rk
    FROM pts p, centroids c WHERE c.longitude IS NOT NULL)
  WHERE rk = 1)
SELECT d AS occur_date, jurisdiction_code, statistical_murder_flag, vic_age_group, vic_sex, vic_race,
  month(d) AS month, day(d) AS day, TRY_CAST(substr(occur_time, 1, 2) AS INTEGER) AS hour,
  dayofweek(d) + 1 AS day_of_week, 1 AS shootings_count, CAST(near.location_id AS BIGINT) AS taxi_location_id
FROM pts JOIN near USING (rid)
"""

CURATED_INCIDENTS_SQL = f"SELECT * FROM ({CLEANED_INCIDENTS_SQL}) WHERE taxi_location_id IN ({HOT})"

DAILY_TRIP_FEATURES_SQL = (
    f"SELECT date, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE pulocationid = {z}) AS BIGINT) AS pulocationid_{z}" for z in DEFAULT_PICKUPS)
    + ", "
    + ", ".join(f"CAST(count(*) FILTER (WHERE dolocationid = {z}) AS BIGINT) AS dolocationid_{z}" for z in DEFAULT_DROPOFFS)
    + ", "
    + ", ".join(f"CAST(count(*) FILTER (WHERE hour = {h}) AS BIGINT) AS hour_{h}" for h in range(24))
    + ", "
    + ", ".join(f"CAST(count(*) FILTER (WHERE day_of_week = {d}) AS BIGINT) AS day_of_week_{d}" for d in range(1, 8))
    + f", CAST(sum(taxi_count) AS BIGINT) AS taxi_count FROM ({CURATED_TRIPS_SQL}) GROUP BY date"
)

DAILY_TRIP_INCIDENT_COUNTS_SQL = f"""
SELECT t.date, t.taxi_count, i.shootings_count FROM
  (SELECT date, CAST(count(*) AS BIGINT) AS taxi_count FROM ({CURATED_TRIPS_SQL}) GROUP BY date) t
  JOIN (SELECT occur_date AS date, CAST(count(*) AS BIGINT) AS shootings_count FROM ({CURATED_INCIDENTS_SQL}) GROUP BY occur_date) i
  USING (date)
"""

INCIDENT_LEVEL_VOCABULARY_SQL = f"""
WITH c AS ({CURATED_INCIDENTS_SQL}),
levels AS (
  SELECT 'jurisdiction_code' AS column_name, lower(trim(jurisdiction_code)) AS level FROM c
  UNION SELECT 'statistical_murder_flag', lower(trim(statistical_murder_flag)) FROM c
  UNION SELECT 'vic_age_group', lower(trim(vic_age_group)) FROM c
  UNION SELECT 'vic_sex', lower(trim(vic_sex)) FROM c
  UNION SELECT 'vic_race', lower(trim(vic_race)) FROM c
  UNION SELECT 'hour', CAST(hour AS VARCHAR) FROM c
  UNION SELECT 'taxi_location_id', CAST(taxi_location_id AS VARCHAR) FROM c)
SELECT min(column_name) AS column_name, min(level) AS level, feature_name FROM (
  SELECT column_name, level, lower('shootings_' || column_name || '_' || level) AS feature_name
  FROM levels WHERE level IS NOT NULL)
GROUP BY feature_name
"""

_DAILY_SERIES = f"({DAILY_TRIP_INCIDENT_COUNTS_SQL})"

LAG_FEATURES_SQL = (
    "SELECT date, taxi_count, "
    + ", ".join(f"lag(taxi_count, {i}) OVER (ORDER BY date) AS lag_{i}" for i in range(1, 13))
    + f" FROM {_DAILY_SERIES} QUALIFY row_number() OVER (ORDER BY date) > 12"
)

TIME_INDEX_SQL = f"SELECT date, CAST(date - min(date) OVER () AS INTEGER) AS time_index FROM ({LAG_FEATURES_SQL})"


def _split_sql(source: str) -> str:
    return f"""
    SELECT *, CASE WHEN position <= a THEN 'train' WHEN position <= b THEN 'validation' ELSE 'test' END AS split FROM (
      SELECT *, round_even(CAST(n AS DECIMAL(20, 6)) * 0.6, 0) AS a,
                round_even(round_even(CAST(n AS DECIMAL(20, 6)) * 0.6, 0) + CAST(n AS DECIMAL(20, 6)) * 0.2, 0) AS b
      FROM (SELECT *, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position, count(*) OVER () AS n FROM {source}))"""


CHRONO_SPLIT_SQL = f"SELECT date, position, split FROM ({_split_sql(_DAILY_SERIES)})"

DIFFERENCE_SERIES_SQL = f"SELECT date, taxi_count, taxi_count - lag(taxi_count) OVER (ORDER BY date) AS value_diff FROM {_DAILY_SERIES}"

_LAG1_SPLIT = f"(SELECT date, split, taxi_count AS actual, CAST(lag_1 AS DOUBLE) AS predicted FROM ({_split_sql('(' + LAG_FEATURES_SQL + ')')}))"

FORECAST_ERROR_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n, avg(pow(actual - predicted, 2)) AS mse, sqrt(avg(pow(actual - predicted, 2))) AS rmse
FROM {_LAG1_SPLIT} WHERE split = 'test' AND actual IS NOT NULL AND predicted IS NOT NULL
"""

BOOTSTRAP_ERROR_VARIANCE_SQL = f"""
WITH val AS (SELECT row_number() OVER (ORDER BY date) AS pos, actual, predicted FROM {_LAG1_SPLIT} WHERE split = 'validation'),
n AS (SELECT count(*) AS n FROM val),
draws AS (
  SELECT t, j, 1 + (CAST(('0x' || substr(md5('1:' || t || ':' || j), 1, 8)) AS BIGINT) % n) AS pick
  FROM range(1, 31) tt(t), val v(j, a, p), n),
per_trial AS (
  SELECT t, sqrt(avg(pow(v.actual - v.predicted, 2))) AS rmse FROM draws JOIN val v ON v.pos = draws.pick GROUP BY t)
SELECT CAST(count(*) AS INTEGER) AS trials, (SELECT CAST(n AS BIGINT) FROM n) AS n, var_samp(rmse) AS rmse_variance FROM per_trial
"""

SEASONAL_DECOMPOSE_SQL = f"""
WITH s AS (
  SELECT date, CAST(taxi_count AS DOUBLE) AS y, row_number() OVER (ORDER BY date) AS pos,
    lag(taxi_count, 6) OVER (ORDER BY date) AS lo, lead(taxi_count, 6) OVER (ORDER BY date) AS hi,
    sum(taxi_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS s13
  FROM {_DAILY_SERIES}),
t AS (SELECT *, CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN (s13 - 0.5 * (lo + hi)) / 12.0 END AS trend, (pos - 1) % 12 AS phase FROM s),
ph AS (SELECT phase, avg(y - trend) AS sk FROM t WHERE trend IS NOT NULL GROUP BY phase),
seas AS (SELECT phase, sk - avg(sk) OVER () AS seasonal FROM ph)
SELECT date, y AS observed, trend, seasonal, y - trend - seasonal AS resid FROM t LEFT JOIN seas USING (phase)
"""

_MISSING_TRIP_COLS = [
    ("VendorID", False), ("lpep_pickup_datetime", False), ("lpep_dropoff_datetime", False), ("store_and_fwd_flag", False),
    ("RatecodeID", True), ("PULocationID", False), ("DOLocationID", False), ("passenger_count", True), ("trip_distance", True),
    ("fare_amount", True), ("extra", True), ("mta_tax", True), ("tip_amount", True), ("tolls_amount", True), ("ehail_fee", True),
    ("improvement_surcharge", True), ("total_amount", True), ("payment_type", True), ("trip_type", True), ("congestion_surcharge", True),
    ("source_file", False),
]

MISSING_PROFILE_TRIPS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL{' OR ' + _nan(c) if dbl else ''}) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS rows, 100.0 * count(*) FILTER (WHERE {c} IS NULL{' OR ' + _nan(c) if dbl else ''}) / count(*) AS pct_missing FROM green_trips"
    for c, dbl in _MISSING_TRIP_COLS
)

_RAW_INCIDENT_COLS = [
    "INCIDENT_KEY", "OCCUR_DATE", "OCCUR_TIME", "BORO", "LOC_OF_OCCUR_DESC", "PRECINCT", "JURISDICTION_CODE",
    "LOC_CLASSFCTN_DESC", "LOCATION_DESC", "STATISTICAL_MURDER_FLAG", "PERP_AGE_GROUP", "PERP_SEX", "PERP_RACE",
    "VIC_AGE_GROUP", "VIC_SEX", "VIC_RACE", "X_COORD_CD", "Y_COORD_CD", "Latitude", "Longitude", "Lon_Lat",
]

MISSING_PROFILE_INCIDENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ('(null)', 'UNKNOWN')) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS rows, 100.0 * count(*) FILTER (WHERE {c} IS NULL OR {c} IN ('(null)', 'UNKNOWN')) / count(*) AS pct_missing "
    f"FROM shooting_incidents WHERE coalesce(INCIDENT_KEY <> 'INCIDENT_KEY', true)"
    for c in _RAW_INCIDENT_COLS
)

ZONE_COUNTS_SQL = f"""
WITH std AS ({STANDARD_TRIPS_SQL}), trips AS (SELECT * FROM std WHERE year(pickup_datetime) BETWEEN 2022 AND 2023)
SELECT 'pickup' AS role, pulocationid AS location_id, CAST(count(*) AS BIGINT) AS n FROM trips WHERE pulocationid IS NOT NULL GROUP BY pulocationid
UNION ALL SELECT 'dropoff', dolocationid, CAST(count(*) AS BIGINT) FROM trips WHERE dolocationid IS NOT NULL GROUP BY dolocationid
UNION ALL SELECT 'incident', taxi_location_id, CAST(count(*) AS BIGINT) FROM ({CLEANED_INCIDENTS_SQL}) WHERE taxi_location_id IS NOT NULL GROUP BY taxi_location_id
"""

HOTSPOT_ZONES_SQL = f"""
SELECT taxi_location_id AS location_id, CAST(count(*) AS BIGINT) AS incidents
FROM ({CLEANED_INCIDENTS_SQL}) WHERE taxi_location_id IS NOT NULL GROUP BY taxi_location_id HAVING count(*) >= 30
"""

TOP_ZONES_SQL = f"""
SELECT role, CAST(rk AS INTEGER) AS rank, location_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY role ORDER BY n DESC, location_id) AS rk FROM ({ZONE_COUNTS_SQL}))
WHERE rk <= 10
"""

PERIOD_COUNTS_TRIPS_SQL = f"""
SELECT r.date, r.raw_trips, CAST(coalesce(v.valid_trips, 0) AS BIGINT) AS valid_trips FROM
  (SELECT CAST(lpep_pickup_datetime AS DATE) AS date, CAST(count(*) AS BIGINT) AS raw_trips FROM green_trips
   WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1) r
  LEFT JOIN (SELECT date, count(*) AS valid_trips FROM ({CURATED_TRIPS_SQL}) GROUP BY date) v USING (date)
"""

PERIOD_COUNTS_INCIDENTS_SQL = f"""
SELECT month_start, CAST(count(DISTINCT incident_key) AS BIGINT) AS incidents, CAST(count(*) AS BIGINT) AS victims FROM (
  SELECT incident_key, CAST(date_trunc('month', CAST(try_strptime(occur_date, '%m/%d/%Y') AS DATE)) AS DATE) AS month_start
  FROM ({STANDARD_INCIDENTS_SQL}) WHERE regexp_full_match(occur_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}'))
WHERE month_start IS NOT NULL GROUP BY month_start
"""

JOIN_EITHER_ENDPOINT_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS tid, * FROM ({CURATED_TRIPS_SQL})),
ends AS (SELECT DISTINCT tid, date, z AS location_id FROM (
  SELECT tid, date, pulocationid AS z FROM t UNION ALL SELECT tid, date, dolocationid FROM t) WHERE z IS NOT NULL),
tc AS (SELECT date, location_id, CAST(count(*) AS BIGINT) AS trips FROM ends GROUP BY ALL),
ic AS (SELECT occur_date AS date, taxi_location_id AS location_id, CAST(count(*) AS BIGINT) AS shootings_count FROM ({CURATED_INCIDENTS_SQL}) GROUP BY ALL)
SELECT date, location_id, trips, shootings_count FROM tc JOIN ic USING (date, location_id)
"""

ZONE_DAILY_SERIES_SQL = f"""
WITH tc AS (SELECT pulocationid AS location_id, date, CAST(count(*) AS BIGINT) AS taxi_count FROM ({CURATED_TRIPS_SQL}) GROUP BY ALL),
ic AS (SELECT taxi_location_id AS location_id, occur_date AS date, count(*) AS s FROM ({CURATED_INCIDENTS_SQL}) GROUP BY ALL)
SELECT location_id, date, taxi_count, CAST(coalesce(s, 0) AS BIGINT) AS shootings_count FROM tc LEFT JOIN ic USING (location_id, date)
"""

LATE_TRIP_ROWS_SQL = """
SELECT * FROM (
  SELECT *, CAST((year(lpep_pickup_datetime) * 12 + month(lpep_pickup_datetime))
    - (CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 1) AS INTEGER) * 12
       + CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER)) AS INTEGER) AS months_off
  FROM green_trips)
WHERE months_off IS NULL OR months_off <> 0
"""

SCAN_MONTHLY_TRIPS_SQL = f"""
WITH {_AS_CODED_MONTHS}
SELECT * EXCLUDE (y, m) FROM (
  SELECT *, CAST(regexp_extract(source_file, '([0-9]{{4}})-([0-9]{{2}})', 1) AS INTEGER) AS y,
            CAST(regexp_extract(source_file, '([0-9]{{4}})-([0-9]{{2}})', 2) AS INTEGER) AS m
  FROM green_trips)
WHERE (y, m) IN (SELECT (y, m) FROM months)
"""

SCAN_TRIPS_WITH_SCHEMA_SQL = """
SELECT VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
  DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
  improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
FROM green_trips
"""

RETENTION_COUNTS_SQL = f"""
WITH ct AS ({CURATED_TRIPS_SQL}), ci AS ({CURATED_INCIDENTS_SQL})
SELECT 'trips_raw' AS stage, CAST(count(*) AS BIGINT) AS rows FROM green_trips
UNION ALL SELECT 'trips_standard', CAST(count(*) AS BIGINT) FROM ({STANDARD_TRIPS_SQL})
UNION ALL SELECT 'trips_valid', CAST(count(*) AS BIGINT) FROM ct
UNION ALL SELECT 'incidents_raw', CAST(count(*) AS BIGINT) FROM shooting_incidents
UNION ALL SELECT 'incidents_standard', CAST(count(*) AS BIGINT) FROM ({STANDARD_INCIDENTS_SQL})
UNION ALL SELECT 'incidents_curated', CAST(count(*) AS BIGINT) FROM ci
UNION ALL SELECT 'days_trips', CAST(count(DISTINCT date) AS BIGINT) FROM ct
UNION ALL SELECT 'days_incidents', CAST(count(DISTINCT occur_date) AS BIGINT) FROM ci
UNION ALL SELECT 'days_joined', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT date FROM ct INTERSECT SELECT DISTINCT occur_date FROM ci)
"""

INCIDENT_DEMAND_EFFECT_SQL = f"""
WITH t AS ({CURATED_TRIPS_SQL}),
e AS (SELECT DISTINCT taxi_location_id AS location_id, occur_date FROM ({CURATED_INCIDENTS_SQL})),
d AS (SELECT location_id, CAST(o AS INTEGER) AS day_offset, occur_date + CAST(o AS INTEGER) AS date FROM e, range(-12, 13) r(o)
      WHERE occur_date + CAST(o AS INTEGER) BETWEEN (SELECT min(date) FROM t) AND (SELECT max(date) FROM t)),
c AS (SELECT date, location_id, count(*) AS n FROM
      (SELECT date, pulocationid AS location_id FROM t UNION ALL SELECT date, dolocationid FROM t WHERE dolocationid <> pulocationid) GROUP BY ALL)
SELECT location_id, day_offset, count(*) AS events, CAST(coalesce(sum(n), 0) AS BIGINT) AS trips, coalesce(sum(n), 0) / count(*) AS mean_trips
FROM d LEFT JOIN c USING (location_id, date) GROUP BY ALL
"""

ZONE_LOOKUP_SQL = f"""
SELECT location_id, Borough AS borough, Zone AS zone, service_zone, longitude, latitude
FROM (SELECT *, LocationID AS location_id FROM taxi_zones) JOIN ({ZONE_CENTROIDS_SQL}) USING (location_id)
"""

ORACLE_SQL: dict[str, str] = {
    "standardize_trips": STANDARD_TRIPS_SQL,
    "standardize_incidents": STANDARD_INCIDENTS_SQL,
    "eligible_zones": ELIGIBLE_ZONES_SQL,
    "zone_centroids": ZONE_CENTROIDS_SQL,
    "join_zone_lookup": ZONE_LOOKUP_SQL,
    "curate_trips": CURATED_TRIPS_SQL,
    "curate_trips_as_coded": CURATED_TRIPS_AS_CODED_SQL,
    "curate_incidents": CURATED_INCIDENTS_SQL,
    "daily_trip_features": DAILY_TRIP_FEATURES_SQL,
    "daily_trip_incident_counts": DAILY_TRIP_INCIDENT_COUNTS_SQL,
    "incident_level_vocabulary": INCIDENT_LEVEL_VOCABULARY_SQL,
    "trip_rule_violations": TRIP_RULE_VIOLATIONS_SQL,
    "missing_profile_trips": MISSING_PROFILE_TRIPS_SQL,
    "missing_profile_incidents": MISSING_PROFILE_INCIDENTS_SQL,
    "zone_counts": ZONE_COUNTS_SQL,
    "hotspot_zones": HOTSPOT_ZONES_SQL,
    "top_zones": TOP_ZONES_SQL,
    "period_counts_trips": PERIOD_COUNTS_TRIPS_SQL,
    "period_counts_incidents": PERIOD_COUNTS_INCIDENTS_SQL,
    "join_either_endpoint": JOIN_EITHER_ENDPOINT_SQL,
    "zone_daily_series": ZONE_DAILY_SERIES_SQL,
    "late_trip_rows": LATE_TRIP_ROWS_SQL,
    "scan_monthly_trips": SCAN_MONTHLY_TRIPS_SQL,
    "scan_trips_with_schema": SCAN_TRIPS_WITH_SCHEMA_SQL,
    "reproject_incidents": REPROJECTED_INCIDENTS_SQL,
    "nearest_zone_incidents": NEAREST_ZONE_INCIDENTS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "time_index": TIME_INDEX_SQL,
    "chrono_split": CHRONO_SPLIT_SQL,
    "difference_series": DIFFERENCE_SERIES_SQL,
    "seasonal_decompose": SEASONAL_DECOMPOSE_SQL,
    "forecast_error": FORECAST_ERROR_SQL,
    "bootstrap_error_variance": BOOTSTRAP_ERROR_VARIANCE_SQL,
    "retention_counts": RETENTION_COUNTS_SQL,
    "incident_demand_effect": INCIDENT_DEMAND_EFFECT_SQL,
}
