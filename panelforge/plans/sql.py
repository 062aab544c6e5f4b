"""SQL text fragments shared by the reference SQL statements of the jobs.

Each job module keeps, beside its code, SQL (DuckDB dialect, over the tables registered as
views under their own names) that states what the job returns; the tests run both and
compare. These fragments spell the common definitions once: the lenient date, NaN as
missing, the aggregate test and the cleaned epidemic panel.
"""

# The stored text as a date when it is YYYY-MM-DD naming a real day, else NULL.
PARSED_DATE = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END"


def nn(column: str) -> str:
    """A double column with NaN read as NULL."""
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


NOT_AGGREGATE = "NOT coalesce(starts_with(iso_code, 'AGG_'), false)"

# Three capitals with an optional dash and six digits.
NATIONAL_CODE = "regexp_full_match(iso_code, '[A-Z]{3}(-[0-9]{6})?')"

# The cleaned epidemic panel (clean_epidemic), as a CTE body.
CLEAN_EPIDEMIC = f"""
SELECT record_id, iso_code, date, new_cases, total_cases, new_deaths, total_deaths FROM (
  SELECT record_id, iso_code, date,
         coalesce(CASE WHEN new_cases < 0 THEN 0.0 ELSE new_cases END, 0.0) AS new_cases,
         CASE WHEN total_cases < 0 THEN 0.0 ELSE total_cases END AS total_cases,
         coalesce(CASE WHEN new_deaths < 0 THEN 0.0 ELSE new_deaths END, 0.0) AS new_deaths,
         CASE WHEN total_deaths < 0 THEN 0.0 ELSE total_deaths END AS total_deaths,
         row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) AS rn
  FROM (
    SELECT record_id, iso_code, {PARSED_DATE} AS date,
           {nn('new_cases')} AS new_cases, {nn('total_cases')} AS total_cases,
           {nn('new_deaths')} AS new_deaths, {nn('total_deaths')} AS total_deaths
    FROM daily_records WHERE {NOT_AGGREGATE}
  ) raw_rows
) ranked WHERE rn = 1
"""

# The cleaned prevention panel (clean_prevention), as a CTE body.
CLEAN_PREVENTION = f"""
SELECT record_id, iso_code, date, people_vaccinated, new_tests, stringency_index FROM (
  SELECT record_id, iso_code, date,
         coalesce(CASE WHEN iso_code IS NULL THEN people_vaccinated
                       ELSE coalesce(people_vaccinated, last_value(people_vaccinated IGNORE NULLS) OVER (
                            PARTITION BY iso_code ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END,
                  0.0) AS people_vaccinated,
         coalesce(CASE WHEN new_tests < 0 THEN 0.0 ELSE new_tests END, 0.0) AS new_tests,
         stringency_index,
         row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) AS rn
  FROM (
    SELECT record_id, iso_code, {PARSED_DATE} AS date,
           {nn('people_vaccinated')} AS people_vaccinated, {nn('new_tests')} AS new_tests,
           {nn('stringency_index')} AS stringency_index
    FROM daily_records WHERE {NOT_AGGREGATE}
  ) raw_rows
) ranked WHERE rn = 1
"""

# The cleaned entity table (clean_locations), as a CTE body.
CLEAN_LOCATIONS = f"""
SELECT record_id, iso_code, continent, location, population, population_density, median_age,
       gdp_per_capita, hospital_beds_per_thousand, human_development_index FROM (
  SELECT record_id, iso_code, continent, location, {nn('population')} AS population,
         {nn('population_density')} AS population_density, {nn('median_age')} AS median_age,
         {nn('gdp_per_capita')} AS gdp_per_capita,
         {nn('hospital_beds_per_thousand')} AS hospital_beds_per_thousand,
         {nn('human_development_index')} AS human_development_index,
         row_number() OVER (PARTITION BY iso_code ORDER BY record_id) AS rn
  FROM daily_records WHERE {NOT_AGGREGATE}
) ranked WHERE rn = 1
"""

# Dim_Time over the cleaned epidemic dates, without the load time.
DIM_TIME = f"""
SELECT CAST(d - lo + 1 AS INTEGER) AS time_sk, d AS date, strftime(d, '%Y-%m') AS month,
       CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
       CAST(year(d) AS INTEGER) AS year, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
       isodow(d) >= 6 AS is_weekend, CAST(d - DATE '2020-01-01' AS INTEGER) AS days_since_start
FROM (SELECT min(date) AS lo, max(date) AS hi FROM ({CLEAN_EPIDEMIC}) ce) b,
     LATERAL (SELECT CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS d) days
WHERE lo IS NOT NULL
"""

# Dim_Location_Context over the cleaned entity table, without the load time.
DIM_LOCATION = f"""
SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS location_sk, iso_code, location, continent,
       population, population_density, median_age, gdp_per_capita, hospital_beds_per_thousand,
       human_development_index
FROM ({CLEAN_LOCATIONS}) cl WHERE iso_code IS NOT NULL
"""
