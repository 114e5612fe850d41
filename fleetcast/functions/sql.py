"""The key rules of :mod:`fleetcast.functions.keys` spelled in DuckDB SQL.

The DuckDB statements next to the jobs (``*_SQL`` constants) use these
fragments to state, independently of Spark, what each job returns.  Each
fragment is an expression over the raw columns of the row in scope.
"""

# The six characters before the four-character extension of file_name.
AIRCRAFT = (
    "(CASE WHEN length(file_name) >= 10 THEN substr(file_name, length(file_name) - 9, 6)"
    " ELSE substr(file_name, 1, greatest(length(file_name) - 4, 0)) END)"
)

# The first ten characters of sample_time as a strict yyyy-MM-dd date.
LINE_DAY = (
    "(CASE WHEN regexp_full_match(substr(sample_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " THEN CAST(try_strptime(substr(sample_time, 1, 10), '%Y-%m-%d') AS DATE) END)"
)

# The first 19 characters of sample_time as a wall-clock timestamp.
LINE_TIME = (
    "(CASE WHEN regexp_full_match(substr(sample_time, 1, 19),"
    " '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')"
    " THEN try_strptime(replace(substr(sample_time, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"
)

# The first six characters of file_name read as DDMMYY with year 20YY.
FILE_DAY = (
    "(CASE WHEN regexp_full_match(substr(file_name, 1, 6), '[0-9]{6}')"
    " THEN CAST(try_strptime('20' || substr(file_name, 5, 2) || '-' || substr(file_name, 3, 2)"
    " || '-' || substr(file_name, 1, 2), '%Y-%m-%d') AS DATE) END)"
)

# The same token read in the wrong order, as YYMMDD.
FILE_DAY_SWAPPED = (
    "(CASE WHEN regexp_full_match(substr(file_name, 1, 6), '[0-9]{6}')"
    " THEN CAST(try_strptime('20' || substr(file_name, 1, 2) || '-' || substr(file_name, 3, 2)"
    " || '-' || substr(file_name, 5, 2), '%Y-%m-%d') AS DATE) END)"
)

# A requested day read strictly as yyyy-MM-dd.
REQUESTED_DAY = (
    "(CASE WHEN regexp_full_match(requested_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
    " THEN CAST(try_strptime(requested_day, '%Y-%m-%d') AS DATE) END)"
)


# Each (file_name, line_no) once, from its latest delivery.
LATEST_LINES = (
    "SELECT * FROM flight_samples"
    " QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at DESC) = 1"
)

# Utilization resolved to the current row of each (aircraft_id, day).
RESOLVED_UTILIZATION = (
    "SELECT * FROM utilization QUALIFY row_number() OVER (PARTITION BY aircraft_id, day"
    " ORDER BY loaded_at DESC NULLS LAST, flight_hours DESC NULLS LAST,"
    " flight_cycles DESC NULLS LAST, delayed_minutes DESC NULLS LAST) = 1"
)

# Deduplicated lines keyed by aircraft and line day (readable days only).
DAY_LINES = (
    f"SELECT file_name, line_no, value, {AIRCRAFT} AS aircraft_id, {LINE_DAY} AS day"
    f" FROM ({LATEST_LINES}) WHERE {LINE_DAY} IS NOT NULL"
)

# Daily sensor means per aircraft-day.
DAILY_MEANS = (
    f"SELECT aircraft_id, day, avg(value) AS sensor_avg, count(value) AS samples,"
    f" count(DISTINCT file_name) AS files FROM ({DAY_LINES}) GROUP BY aircraft_id, day"
)

# KPI rows joined to their aircraft-day's daily mean.
FEATURE_ROWS = (
    "SELECT u.aircraft_id, u.day, u.flight_hours, u.flight_cycles, u.delayed_minutes, d.sensor_avg"
    f" FROM utilization u JOIN ({DAILY_MEANS}) d ON u.aircraft_id = d.aircraft_id AND u.day = d.day"
)

# The labelled matrix: Maintenance when a watched interruption starts in [day, day + 6].
MATRIX = (
    "SELECT f.*, CASE WHEN EXISTS (SELECT 1 FROM interruptions i WHERE i.subsystem = '3453'"
    " AND i.aircraft_id = f.aircraft_id AND i.start_time IS NOT NULL"
    " AND CAST(i.start_time AS DATE) BETWEEN f.day AND f.day + 6)"
    " THEN 'Maintenance' ELSE 'NonMaintenance' END AS label"
    f" FROM ({FEATURE_ROWS}) f"
)
