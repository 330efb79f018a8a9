"""Reference SQL fragments (DuckDB dialect) describing the processed layer.

The reports' reference queries are written against views named after the raw feed
tables (``raw_results``, ``raw_races`` ...) and share these common table expressions.
They state the results declaratively and serve as independent checks of the Spark jobs.
"""

# Per delivery, the lowest resultId per (raceId, driverId); processed column names.
KEPT_RESULTS_CTE = """
kept_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, grid, position, positionText AS position_text,
         positionOrder AS position_order, points, laps, time, milliseconds,
         fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM raw_results WHERE file_date <= '2021-04-25'
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) = 1
)"""

# The processed results table after the last delivery: latest delivery per (result, race).
RESULTS_CTE = KEPT_RESULTS_CTE + """,
results AS (
  SELECT * FROM kept_results
  QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1
)"""

LAP_TIMES_CTE = """
lap_times AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM raw_lap_times WHERE file_date <= '2021-04-25'
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1
)"""

PIT_STOPS_CTE = """
pit_stops AS (
  SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM raw_pit_stops WHERE file_date <= '2021-04-25'
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1
)"""

QUALIFYING_CTE = """
qualifying AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         constructorId AS constructor_id, number, position, q1, q2, q3, file_date
  FROM raw_qualifying WHERE file_date <= '2021-04-25'
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC) = 1
)"""

# Dimension snapshots of every delivery, keyed by (id, file_date).
SNAPSHOTS_CTE = r"""
races_s AS (
  SELECT raceId AS race_id, year AS race_year, name AS race_name, circuitId AS circuit_id,
         CASE WHEN regexp_full_match(time, '\d{2}:\d{2}:\d{2}')
              THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S')
         END AS race_date,
         file_date
  FROM raw_races
),
circuits_s AS (SELECT circuitId AS circuit_id, location AS circuit_location, file_date FROM raw_circuits),
drivers_s AS (
  SELECT DISTINCT driverId AS driver_id, name.forename || ' ' || name.surname AS driver_name,
         number AS driver_number, nationality AS driver_nationality, file_date
  FROM raw_drivers
),
constructors_s AS (SELECT constructorId AS constructor_id, name AS team, file_date FROM raw_constructors)"""

RACE_RESULTS_CTE = KEPT_RESULTS_CTE + "," + SNAPSHOTS_CTE + """,
rr_rows AS (
  SELECT k.race_id, r.race_year, r.race_name, r.race_date, c.circuit_location, d.driver_name,
         d.driver_number, d.driver_nationality, t.team, k.grid, k.fastest_lap, k.time AS race_time,
         k.points, k.position, k.file_date, k.driver_id
  FROM kept_results k
  JOIN races_s r ON r.race_id = k.race_id AND r.file_date = k.file_date
  JOIN circuits_s c ON c.circuit_id = r.circuit_id AND c.file_date = k.file_date
  JOIN drivers_s d ON d.driver_id = k.driver_id AND d.file_date = k.file_date
  JOIN constructors_s t ON t.constructor_id = k.constructor_id AND t.file_date = k.file_date
),
race_results AS (
  SELECT * EXCLUDE (driver_id), CAST(NULL AS TIMESTAMP) AS created_date FROM (
    SELECT * FROM rr_rows WHERE driver_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_name ORDER BY file_date DESC, driver_id) = 1
    UNION ALL
    SELECT * FROM rr_rows WHERE driver_name IS NULL)
)"""

DRIVER_STANDINGS_CTE = RACE_RESULTS_CTE + """,
driver_standings AS (
  SELECT race_year, driver_name, driver_nationality, total_points, wins,
         CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
  FROM (SELECT race_year, driver_name, driver_nationality, CAST(sum(points) AS DOUBLE) AS total_points,
               CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
        FROM race_results GROUP BY ALL)
)"""

CALCULATED_RESULTS_CTE = KEPT_RESULTS_CTE + "," + SNAPSHOTS_CTE + """,
crr_rows AS (
  SELECT r.race_year, t.team AS team_name, k.driver_id, d.driver_name, k.race_id, k.position,
         CAST(trunc(k.points) AS INTEGER) AS points, CAST(11 - k.position AS INTEGER) AS calculated_points,
         k.file_date
  FROM kept_results k
  JOIN drivers_s d ON d.driver_id = k.driver_id AND d.file_date = k.file_date
  JOIN constructors_s t ON t.constructor_id = k.constructor_id AND t.file_date = k.file_date
  JOIN races_s r ON r.race_id = k.race_id AND r.file_date = k.file_date
  WHERE k.position <= 10
),
calculated_race_results AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id,
         l.position, l.points, l.calculated_points,
         CAST(NULL AS TIMESTAMP) AS created_date, CAST(NULL AS TIMESTAMP) AS updated_date
  FROM (SELECT * FROM crr_rows QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) = 1) f
  JOIN (SELECT * FROM crr_rows QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1) l
    USING (driver_id, race_id)
)"""
