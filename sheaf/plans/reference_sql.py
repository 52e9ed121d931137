"""Reference SQL (DuckDB dialect) for the jobs, over the raw inputs as views.

The views are named after the raw inputs: ``crop_observations``,
``temperature_csv``, ``flag_csv`` and ``series_lines``.  Each constant states
in plain SQL what one job returns; the tests run them in DuckDB and compare
with the Spark results.  Shared steps (staging, dimensions, fact) are common
table expressions composed below.
"""

from __future__ import annotations

# One well-formed UTF-8 sequence over hex text (same rule as the Spark code).
_C = "[89AB][0-9A-F]"
_UTF8_HEX = (
    f"[0-7][0-9A-F]|C[2-9A-F]{_C}|D[0-9A-F]{_C}|E0[AB][0-9A-F]{_C}|E[1-9A-CEF]{_C}{_C}"
    f"|ED[89][0-9A-F]{_C}|F0[9AB][0-9A-F]{_C}{_C}|F[1-3]{_C}{_C}{_C}|F48[0-9A-F]{_C}{_C}"
)


def _utf8_text(raw: str) -> str:
    """SQL text: ``raw`` decoded as UTF-8, each invalid byte as '?', trailing CR dropped."""
    marked = f"regexp_replace(hex({raw}), '({_UTF8_HEX})|([0-9A-F]{{2}})', '\\1|\\2#', 'g')"
    fixed = f"regexp_replace(regexp_replace({marked}, '\\|[0-9A-F]{{2}}#', '3F', 'g'), '\\|#', '', 'g')"
    return f"regexp_replace(decode(unhex({fixed})), '\\r$', '')"


def _unquote(field: str) -> str:
    return (
        f"NULLIF(CASE WHEN {field} LIKE '\"%\"' AND length({field}) >= 2 "
        f"THEN replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"') ELSE {field} END, '')"
    )


STAGE_TEMPERATURE_CTE = f"""
t_text AS (
  SELECT file_name, line_no, {_utf8_text('raw')} AS text FROM temperature_csv WHERE line_no > 1
),
t_fields AS (
  SELECT regexp_extract(text, '^([^,]*),([^,]*),([^,]*),(.*)$', 1) AS f1,
         regexp_extract(text, '^([^,]*),([^,]*),([^,]*),(.*)$', 2) AS f2,
         regexp_extract(text, '^([^,]*),([^,]*),([^,]*),(.*)$', 3) AS f3,
         regexp_extract(text, '^([^,]*),([^,]*),([^,]*),(.*)$', 4) AS f4
  FROM t_text
),
stage_temperature AS (
  SELECT CAST(NULLIF(f1, '') AS DATE) AS dt,
         CAST(NULLIF(f2, '') AS DOUBLE) AS average_temperature,
         CAST(NULLIF(f3, '') AS DOUBLE) AS average_temperature_uncertainty,
         {_unquote('f4')} AS country
  FROM t_fields
)"""

STAGE_FLAG_CTE = f"""
f_text AS (
  SELECT {_utf8_text('raw')} AS text FROM flag_csv WHERE line_no > 1
),
stage_flag AS (
  SELECT {_unquote("regexp_extract(text, '^([^,]*),(.*)$', 1)")} AS flag_code,
         {_unquote("regexp_extract(text, '^([^,]*),(.*)$', 2)")} AS flag_description
  FROM f_text
)"""

STAGE_CHEMICAL_CTE = """
s_records AS (
  SELECT line FROM series_lines
  WHERE json_extract_string(line, '$.series_id') IS NOT NULL
    AND json_extract_string(line, '$.name') = 'Agrochemical Output Index, Annual'
),
s_points AS (
  SELECT line, unnest(json_extract(line, '$.data[*]')) AS pair FROM s_records
),
stage_agri_chemical AS (
  SELECT json_extract_string(line, '$.series_id') AS series_id,
         json_extract_string(line, '$.name') AS name,
         json_extract_string(line, '$.units') AS units,
         json_extract_string(line, '$.f') AS f,
         json_extract_string(line, '$.copyright') AS copyright,
         json_extract_string(line, '$.source') AS source,
         json_extract_string(line, '$.geography') AS geography,
         CAST(json_extract_string(line, '$.start') AS INT) AS start,
         CAST(json_extract_string(line, '$.end') AS INT) AS "end",
         CAST(json_extract_string(line, '$.last_historical_period') AS INT) AS last_historical_period,
         CAST(timezone('UTC', CAST(json_extract_string(line, '$.last_updated') AS TIMESTAMPTZ))
              AS TIMESTAMP) AS last_updated,
         CAST(json_extract_string(pair, '$[0]') AS INT) AS year,
         CAST(json_extract_string(pair, '$[1]') AS DOUBLE) AS value
  FROM s_points
)"""

TEMPERATURE_DIM_CTE = """
temperature AS (
  SELECT CAST(row_number() OVER (ORDER BY year) - 1 AS BIGINT) AS temperature_id, year,
         average_temperature, average_temperature_uncertainty
  FROM (
    SELECT CAST(year(dt) AS INT) AS year, avg(average_temperature) AS average_temperature,
           sum(average_temperature_uncertainty) AS average_temperature_uncertainty
    FROM stage_temperature
    WHERE country = 'Calvera' AND dt >= DATE '1961-01-01'
    GROUP BY 1
  )
)"""

CHEM_DIM_CTE = """
agri_chem_prod_index AS (
  SELECT CAST(row_number() OVER (ORDER BY year NULLS LAST, value NULLS LAST, units NULLS LAST,
              last_historical_period NULLS LAST, last_updated NULLS LAST) - 1 AS BIGINT)
           AS production_id,
         units, year, value, last_historical_period, last_updated
  FROM (SELECT DISTINCT units, year, value, last_historical_period, last_updated
        FROM stage_agri_chemical)
)"""

ITEM_DIM_CTE = """
item AS (SELECT DISTINCT item_code, item AS item_name FROM crop_observations),
item_name AS (SELECT item_code, min(item_name) AS item_name FROM item GROUP BY item_code)"""

ELEMENT_DIM_CTE = """
element AS (
  SELECT element_code, element AS element_name,
         CASE WHEN min(unit) = max(unit) THEN min(unit) END AS unit
  FROM crop_observations GROUP BY element_code, element
)"""

FLAG_DIM_CTE = """
flag AS (SELECT DISTINCT flag_code, flag_description FROM stage_flag)"""

FACT_CTE = """
fact_rows AS (
  SELECT DISTINCT c.item_code, c.element_code, c.year, c.value, c.flag_code, c.note,
         ch.production_id AS chem_production_id, t.temperature_id
  FROM crop_observations c
  LEFT JOIN agri_chem_prod_index ch ON c.year = ch.year
  LEFT JOIN temperature t ON c.year = t.year
  WHERE c.area = 'Republic of Calvera'
),
crop_production AS (
  SELECT CAST(row_number() OVER (ORDER BY year NULLS LAST, item_code NULLS LAST,
              element_code NULLS LAST, value NULLS LAST, flag_code NULLS LAST, note NULLS LAST,
              chem_production_id NULLS LAST, temperature_id NULLS LAST) - 1 AS BIGINT)
           AS crop_production_id,
         item_code, element_code, year, value, flag_code, chem_production_id, temperature_id
  FROM fact_rows
)"""


def _with(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select.strip() + "\n"


_CHAIN = (STAGE_TEMPERATURE_CTE, STAGE_CHEMICAL_CTE, TEMPERATURE_DIM_CTE, CHEM_DIM_CTE, FACT_CTE)
_ALL_DIMS = (
    STAGE_TEMPERATURE_CTE, STAGE_CHEMICAL_CTE, STAGE_FLAG_CTE, TEMPERATURE_DIM_CTE,
    CHEM_DIM_CTE, ITEM_DIM_CTE, ELEMENT_DIM_CTE, FLAG_DIM_CTE, FACT_CTE,
)

STAGE_TEMPERATURE = _with(STAGE_TEMPERATURE_CTE, select="SELECT * FROM stage_temperature")
STAGE_FLAGS = _with(STAGE_FLAG_CTE, select="SELECT * FROM stage_flag")
EXTRACT_CHEM_SERIES = _with(STAGE_CHEMICAL_CTE, select="SELECT * FROM stage_agri_chemical")
BUILD_TEMPERATURE_DIM = _with(
    STAGE_TEMPERATURE_CTE, TEMPERATURE_DIM_CTE, select="SELECT * FROM temperature"
)
BUILD_CHEM_INDEX_DIM = _with(
    STAGE_CHEMICAL_CTE, CHEM_DIM_CTE, select="SELECT * FROM agri_chem_prod_index"
)
BUILD_ITEM_DIM = _with(ITEM_DIM_CTE, select="SELECT * FROM item")
BUILD_ELEMENT_DIM = _with(ELEMENT_DIM_CTE, select="SELECT * FROM element")
BUILD_FLAG_DIM = _with(STAGE_FLAG_CTE, FLAG_DIM_CTE, select="SELECT * FROM flag")
BUILD_CROP_FACT = _with(*_CHAIN, select="SELECT * FROM crop_production")

_YEARLY_TOTALS = """
yearly AS (SELECT year, sum(value) AS total FROM crop_production WHERE element_code = 51 GROUP BY year)"""

PRODUCTION_TREND = _with(
    *_CHAIN,
    _YEARLY_TOTALS,
    select="""
SELECT year, total,
       total - lag(total) OVER (ORDER BY year) AS change,
       CASE WHEN lag(total) OVER (ORDER BY year) <> 0
            THEN (total - lag(total) OVER (ORDER BY year)) / lag(total) OVER (ORDER BY year) END
         AS pct_change
FROM yearly""",
)

TOP_ITEMS = _with(
    *_CHAIN,
    ITEM_DIM_CTE,
    select="""
SELECT CAST(row_number() OVER (ORDER BY t.total DESC, t.item_code) AS INT) AS rank,
       t.item_code, n.item_name, t.total
FROM (SELECT item_code, sum(value) AS total FROM crop_production WHERE element_code = 51
      GROUP BY item_code HAVING sum(value) IS NOT NULL
      ORDER BY total DESC, item_code LIMIT 10) t
LEFT JOIN item_name n ON t.item_code = n.item_code""",
)

TOP_ITEMS_BY_YEAR = _with(
    *_CHAIN,
    ITEM_DIM_CTE,
    """
ranked AS (
  SELECT year, item_code, total, CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INT) AS rank
  FROM (SELECT year, item_code, sum(value) AS total FROM crop_production WHERE element_code = 51
        GROUP BY year, item_code)
  WHERE total IS NOT NULL
)""",
    select="""
SELECT r.year, r.item_code, n.item_name, r.total, r.rank, p.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.item_code = r.item_code AND p.year = r.year - 1
LEFT JOIN item_name n ON n.item_code = r.item_code
WHERE r.rank <= 5""",
)


def _corr(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


def _correlation(by: str) -> str:
    group = f"{by}, " if by else ""
    return _with(
        *_CHAIN,
        f"""
per_year AS (
  SELECT {group}year, sum(value) AS total FROM crop_production WHERE element_code = 51
  GROUP BY {group}year
),
joined AS (
  SELECT p.*, t.average_temperature, c.value AS index_value
  FROM per_year p
  LEFT JOIN temperature t ON t.year = p.year
  LEFT JOIN agri_chem_prod_index c ON c.year = p.year
)""",
        select=f"""
SELECT {group}{_corr('total', 'average_temperature')} AS corr_temperature,
       CAST(regr_count(total, average_temperature) AS BIGINT) AS n_temperature,
       {_corr('total', 'index_value')} AS corr_index,
       CAST(count(DISTINCT year) FILTER (WHERE total IS NOT NULL AND index_value IS NOT NULL) AS BIGINT) AS n_index
FROM joined {"GROUP BY " + by if by else ""}""",
    )


PRODUCTION_CORRELATION = _correlation("")
PRODUCTION_CORRELATION_BY_ITEM = _correlation("item_code")

PRODUCTION_TREND_BY_AREA = """
WITH yearly AS (
  SELECT area_code, year, sum(value) AS total
  FROM (SELECT DISTINCT * FROM crop_observations) WHERE element_code = 51
  GROUP BY area_code, year
)
SELECT area_code, year, total,
       total - lag(total) OVER w AS change,
       CASE WHEN lag(total) OVER w <> 0 THEN (total - lag(total) OVER w) / lag(total) OVER w END
         AS pct_change
FROM yearly
WINDOW w AS (PARTITION BY area_code ORDER BY year)
"""

TOP_ITEMS_BY_AREA = """
WITH per_item AS (
  SELECT area_code, item_code, sum(value) AS total
  FROM (SELECT DISTINCT * FROM crop_observations) WHERE element_code = 51
  GROUP BY area_code, item_code HAVING sum(value) IS NOT NULL
),
ranked AS (
  SELECT area_code,
         CAST(row_number() OVER (PARTITION BY area_code ORDER BY total DESC, item_code) AS INT)
           AS rank,
         item_code, total
  FROM per_item
)
SELECT * FROM ranked WHERE rank <= 5
"""

FACT_YEARS_MISSING_DIMENSIONS = _with(
    *_CHAIN,
    select="""
SELECT year, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE temperature_id IS NULL) AS BIGINT) AS n_no_temperature,
       CAST(count(*) FILTER (WHERE chem_production_id IS NULL) AS BIGINT) AS n_no_index
FROM crop_production GROUP BY year""",
)

TREND_SLOPE_BY_ITEM = _with(
    *_CHAIN,
    """
per_year AS (
  SELECT item_code, year, sum(value) AS total FROM crop_production WHERE element_code = 51
  GROUP BY item_code, year HAVING sum(value) IS NOT NULL
)""",
    select="""
SELECT item_code, CAST(count(*) AS BIGINT) AS n_years,
       CASE WHEN count(*) >= 2 THEN regr_slope(total, year) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(total, year) + regr_slope(total, year) * min(year) END
         AS intercept_at_first_year
FROM per_year GROUP BY item_code""",
)

YEARLY_ITEM_ELEMENT_TOTALS = _with(
    *_CHAIN,
    select="""
SELECT year, item_code, element_code, sum(value) AS total, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null_values
FROM crop_production GROUP BY year, item_code, element_code""",
)

CHEM_INDEX_HISTORY_SPLIT = _with(
    STAGE_CHEMICAL_CTE,
    CHEM_DIM_CTE,
    select="""
SELECT production_id, year, value, last_historical_period, year > last_historical_period AS is_forecast
FROM agri_chem_prod_index""",
)

_DENORMALIZED = """
SELECT f.crop_production_id, f.year, f.item_code, n.item_name, f.element_code, e.element_name,
       e.unit, f.value, f.flag_code, fl.flag_description, t.average_temperature,
       c.value AS index_value
FROM crop_production f
LEFT JOIN item_name n ON n.item_code = f.item_code
LEFT JOIN element e ON e.element_code = f.element_code
LEFT JOIN flag fl ON fl.flag_code = f.flag_code
LEFT JOIN temperature t ON t.temperature_id = f.temperature_id
LEFT JOIN agri_chem_prod_index c ON c.production_id = f.chem_production_id
"""

DENORMALIZED_FACT_VIEW = _with(
    *_ALL_DIMS, select=_DENORMALIZED + "WHERE f.year BETWEEN 2000 AND 2010"
)
REPLICATED_DIMENSION_JOIN = _with(*_ALL_DIMS, select=_DENORMALIZED)

FILTER_AREA_YEAR_RANGE = """
SELECT * FROM crop_observations WHERE area = 'Republic of Calvera' AND year > 1960
"""

DISTINCT_CROP_OBSERVATIONS = "SELECT DISTINCT * FROM crop_observations\n"

NUMBER_ALL_OBSERVATIONS = """
SELECT CAST(row_number() OVER (ORDER BY area_code NULLS LAST, item_code NULLS LAST,
            element_code NULLS LAST, year NULLS LAST, value NULLS LAST, flag_code NULLS LAST,
            note NULLS LAST, area NULLS LAST, item NULLS LAST, unit NULLS LAST) - 1 AS BIGINT) AS row_id,
       area_code, item_code, element_code, year, value, flag_code, note, area, item, unit
FROM crop_observations
"""

ELEMENT_UNIT_CONFLICTS = """
WITH pairs AS (
  SELECT element_code, element, unit, count(*) AS n_rows FROM crop_observations
  WHERE unit IS NOT NULL GROUP BY element_code, element, unit
)
SELECT * FROM pairs p
WHERE (SELECT count(*) FROM pairs q WHERE q.element_code = p.element_code AND q.element = p.element) >= 2
"""

LIST_ITEM_NAME_CONFLICTS = """
WITH pairs AS (SELECT item_code, item, count(*) AS n_rows FROM crop_observations GROUP BY item_code, item),
names AS (SELECT item_code, CAST(count(*) AS INT) AS n_names FROM pairs GROUP BY item_code)
SELECT p.item_code, p.item, p.n_rows, n.n_names FROM pairs p JOIN names n USING (item_code)
WHERE n.n_names >= 2
"""

AREA_NAME_VARIANTS = """
WITH pairs AS (SELECT area_code, area, count(*) AS n_rows FROM crop_observations GROUP BY area_code, area),
names AS (SELECT area_code, count(*) AS n_names FROM pairs GROUP BY area_code)
SELECT p.area_code, p.area, p.n_rows FROM pairs p JOIN names n USING (area_code) WHERE n.n_names >= 2
"""

LIST_ORPHAN_FLAGS = _with(
    STAGE_FLAG_CTE,
    select="""
SELECT flag_code, count(*) AS n_rows FROM crop_observations
WHERE flag_code IS NOT NULL
  AND flag_code NOT IN (SELECT flag_code FROM stage_flag WHERE flag_code IS NOT NULL)
GROUP BY flag_code""",
)

DUPLICATE_OBSERVATION_REPORT = """
SELECT area_code, item_code, element_code, year, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crop_observations d
         WHERE d.area_code = c.area_code AND d.item_code = c.item_code
           AND d.element_code = c.element_code AND d.year = c.year)) AS n_distinct_rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM crop_observations c
GROUP BY area_code, item_code, element_code, year
HAVING count(*) >= 2
"""

LATE_TEMPERATURE_CORRECTIONS = _with(
    STAGE_TEMPERATURE_CTE,
    select="""
SELECT country, dt, count(*) AS n_rows,
       count(DISTINCT average_temperature)
         + max(CASE WHEN average_temperature IS NULL THEN 1 ELSE 0 END) AS n_distinct_temperatures,
       min(average_temperature) AS min_temperature, max(average_temperature) AS max_temperature
FROM stage_temperature GROUP BY country, dt HAVING count(*) >= 2""",
)

TEMPERATURE_BY_COUNTRY_YEAR = _with(
    STAGE_TEMPERATURE_CTE,
    select="""
SELECT country, CAST(year(dt) AS INT) AS year, avg(average_temperature) AS mean_temperature,
       sum(average_temperature_uncertainty) AS sum_uncertainty, count(*) AS n_months,
       count(average_temperature) AS n_with_value
FROM stage_temperature GROUP BY country, year(dt)""",
)

CROP_NULL_PROFILE = """
SELECT column_name, n_rows, n_null FROM (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE area_code IS NULL) AS area_code,
         count(*) FILTER (WHERE area IS NULL) AS area,
         count(*) FILTER (WHERE item_code IS NULL) AS item_code,
         count(*) FILTER (WHERE item IS NULL) AS item,
         count(*) FILTER (WHERE element_code IS NULL) AS element_code,
         count(*) FILTER (WHERE element IS NULL) AS element,
         count(*) FILTER (WHERE year_code IS NULL) AS year_code,
         count(*) FILTER (WHERE year IS NULL) AS year,
         count(*) FILTER (WHERE unit IS NULL) AS unit,
         count(*) FILTER (WHERE value IS NULL) AS value,
         count(*) FILTER (WHERE flag_code IS NULL) AS flag_code,
         count(*) FILTER (WHERE note IS NULL) AS note
  FROM crop_observations
) UNPIVOT (n_null FOR column_name IN (area_code, area, item_code, item, element_code, element,
                                      year_code, year, unit, value, flag_code, note))
"""

GATE_STAGING_COUNTS = _with(
    STAGE_TEMPERATURE_CTE,
    STAGE_FLAG_CTE,
    STAGE_CHEMICAL_CTE,
    """
counts AS (
  SELECT 'stage_temperature' AS table_name, count(*) AS n FROM stage_temperature
  UNION ALL SELECT 'stage_flag', count(*) FROM stage_flag
  UNION ALL SELECT 'stage_crop_production', count(*) FROM crop_observations
  UNION ALL SELECT 'stage_agri_chemical', count(*) FROM stage_agri_chemical
)""",
    select="""
SELECT table_name, 'row_count' AS check_name, CAST(n AS BIGINT) AS n_rows,
       CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS n_violations, n > 0 AS passed
FROM counts""",
)

STAGE_SOURCES = _with(
    STAGE_TEMPERATURE_CTE,
    STAGE_FLAG_CTE,
    STAGE_CHEMICAL_CTE,
    select="""
SELECT 'stage_temperature' AS table_name, count(*) AS n_rows FROM stage_temperature
UNION ALL SELECT 'stage_flag', count(*) FROM stage_flag
UNION ALL SELECT 'stage_crop_production', count(*) FROM crop_observations
UNION ALL SELECT 'stage_agri_chemical', count(*) FROM stage_agri_chemical""",
)

GATE_DIMENSION_COUNTS = _with(
    *_ALL_DIMS,
    """
counts AS (
  SELECT 'temperature' AS table_name, count(*) AS n FROM temperature
  UNION ALL SELECT 'agri_chem_prod_index', count(*) FROM agri_chem_prod_index
  UNION ALL SELECT 'item', count(*) FROM item
  UNION ALL SELECT 'element', count(*) FROM element
  UNION ALL SELECT 'flag', count(*) FROM flag
)""",
    select="""
SELECT table_name, 'row_count' AS check_name, CAST(n AS BIGINT) AS n_rows,
       CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) AS n_violations, n > 0 AS passed
FROM counts""",
)

GATE_FACT_COUNTS = _with(
    *_CHAIN,
    select="""
SELECT 'crop_production' AS table_name, 'row_count' AS check_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS n_violations, count(*) > 0 AS passed
FROM crop_production""",
)


def _pk(table: str, key: str, check: str = "primary_key") -> str:
    return f"""
SELECT '{table}' AS table_name, '{check}' AS check_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS BIGINT) AS n_violations,
       coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END), 0) = 0 AS passed
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})"""


CHECK_DIMENSION_KEYS = _with(
    *_ALL_DIMS,
    select="\nUNION ALL".join(
        [
            _pk("item", "item_code"),
            _pk("element", "element_code"),
            _pk("flag", "flag_code"),
            _pk("temperature", "temperature_id"),
            _pk("agri_chem_prod_index", "production_id"),
            _pk("crop_production", "crop_production_id"),
        ]
    ),
)

CHECK_YEAR_UNIQUE_FOR_LOOKUP = _with(
    STAGE_TEMPERATURE_CTE,
    STAGE_CHEMICAL_CTE,
    TEMPERATURE_DIM_CTE,
    CHEM_DIM_CTE,
    select="\nUNION ALL".join(
        [_pk("temperature", "year", "unique_year"), _pk("agri_chem_prod_index", "year", "unique_year")]
    ),
)


def _not_null(column: str) -> str:
    return f"""
SELECT 'crop_production' AS table_name, 'not_null:{column}' AS check_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS n_violations,
       count(*) FILTER (WHERE {column} IS NULL) = 0 AS passed
FROM crop_production"""


CHECK_FACT_NOT_NULL = _with(
    *_CHAIN,
    select="\nUNION ALL".join(
        _not_null(c) for c in ("crop_production_id", "item_code", "element_code", "flag_code")
    ),
)


def _fk(column: str, table: str, key: str) -> str:
    miss = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"
    return f"""
SELECT 'crop_production' AS table_name, 'foreign_key:{column}' AS check_name,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) AS n_violations,
       count(*) FILTER (WHERE {miss}) = 0 AS passed
FROM crop_production"""


CHECK_FACT_FOREIGN_KEYS = _with(
    *_ALL_DIMS,
    select="\nUNION ALL".join(
        [
            _fk("item_code", "item", "item_code"),
            _fk("element_code", "element", "element_code"),
            _fk("flag_code", "flag", "flag_code"),
            _fk("temperature_id", "temperature", "temperature_id"),
            _fk("chem_production_id", "agri_chem_prod_index", "production_id"),
        ]
    ),
)

SCAN_SERIES_CATALOG = """
WITH r AS (
  SELECT file_name, line_no, line, json_extract(line, '$.data') AS data FROM series_lines
  WHERE json_extract_string(line, '$.series_id') IS NOT NULL
)
SELECT file_name, line_no,
       json_extract_string(line, '$.series_id') AS series_id,
       json_extract_string(line, '$.name') AS name,
       json_extract_string(line, '$.units') AS units,
       json_extract_string(line, '$.f') AS f,
       json_extract_string(line, '$.geography') AS geography,
       CAST(json_extract_string(line, '$.last_historical_period') AS INT) AS last_historical_period,
       CAST(coalesce(json_array_length(data), 0) AS INT) AS n_points,
       CAST(coalesce(len(list_filter(json_extract(line, '$.data[*][1]'), lambda v: v = 'null'::JSON)), 0) AS INT)
         AS n_null_points,
       list_min(json_extract_string(line, '$.data[*][0]')) AS first_period,
       list_max(json_extract_string(line, '$.data[*][0]')) AS last_period
FROM r
"""

FLATTEN_ALL_SERIES = """
WITH r AS (
  SELECT json_extract_string(line, '$.series_id') AS series_id, json_extract_string(line, '$.f') AS f,
         unnest(json_extract(line, '$.data[*]')) AS pair
  FROM series_lines WHERE json_extract_string(line, '$.series_id') IS NOT NULL
)
SELECT series_id, f, json_extract_string(pair, '$[0]') AS period,
       CAST(json_extract_string(pair, '$[1]') AS DOUBLE) AS value
FROM r
"""

PARSE_AUTO_TIMESTAMPS = """
SELECT file_name, line_no, json_extract_string(line, '$.last_updated') AS last_updated_text,
       CAST(timezone('UTC', TRY_CAST(json_extract_string(line, '$.last_updated') AS TIMESTAMPTZ))
            AS TIMESTAMP) AS last_updated
FROM series_lines WHERE json_extract_string(line, '$.last_updated') IS NOT NULL
"""

REPLACE_INVALID_UTF8 = f"""
SELECT 'temperature_csv' AS source, file_name, line_no, {_utf8_text('raw')} AS text,
       CAST(length(regexp_replace(hex(raw), '({_UTF8_HEX})|([0-9A-F]{{2}})', '\\2', 'g')) / 2 AS INT)
         AS n_replaced
FROM temperature_csv
WHERE length(regexp_replace(hex(raw), '({_UTF8_HEX})|([0-9A-F]{{2}})', '\\2', 'g')) > 0
UNION ALL
SELECT 'flag_csv' AS source, file_name, line_no, {_utf8_text('raw')} AS text,
       CAST(length(regexp_replace(hex(raw), '({_UTF8_HEX})|([0-9A-F]{{2}})', '\\2', 'g')) / 2 AS INT)
         AS n_replaced
FROM flag_csv
WHERE length(regexp_replace(hex(raw), '({_UTF8_HEX})|([0-9A-F]{{2}})', '\\2', 'g')) > 0
"""

YIELD_CONSISTENCY_CHECK = """
WITH rows AS (
  SELECT DISTINCT * FROM crop_observations WHERE element_code IN (31, 41, 51)
),
obs AS (
  SELECT area_code, item_code, year,
         count(DISTINCT CASE WHEN element_code = 31 THEN value END) AS n_area,
         min(CASE WHEN element_code = 31 THEN value END) AS area,
         count(DISTINCT CASE WHEN element_code = 41 THEN value END) AS n_yield,
         min(CASE WHEN element_code = 41 THEN value END) AS yld,
         count(DISTINCT CASE WHEN element_code = 51 THEN value END) AS n_prod,
         min(CASE WHEN element_code = 51 THEN value END) AS production,
         count(DISTINCT CASE WHEN element_code = 41 THEN unit END) AS n_unit,
         min(CASE WHEN element_code = 41 THEN unit END) AS yield_unit
  FROM rows GROUP BY area_code, item_code, year
),
checked AS (
  SELECT area_code, item_code, year, area AS area_harvested, production, yield_unit,
         yld AS reported_yield,
         production / area * CASE yield_unit WHEN 'hg/ha' THEN 10000.0 WHEN 'kg/ha' THEN 1000.0
                                             WHEN 't/ha' THEN 1.0 END AS implied_yield
  FROM obs
  WHERE n_area = 1 AND n_yield = 1 AND n_prod = 1 AND n_unit = 1 AND area > 0
    AND yield_unit IN ('hg/ha', 'kg/ha', 't/ha')
)
SELECT *, CASE WHEN implied_yield <> 0 THEN abs(reported_yield - implied_yield) / implied_yield END
       AS rel_diff
FROM checked
WHERE CASE WHEN implied_yield <> 0 THEN abs(reported_yield - implied_yield) / implied_yield > 0.01
           ELSE reported_yield > 0 END
"""

FLAG_MIX_BY_YEAR = _with(
    *_CHAIN,
    STAGE_FLAG_CTE,
    """
per_flag AS (SELECT year, flag_code, count(*) AS n_rows FROM crop_production GROUP BY year, flag_code),
names AS (SELECT flag_code, min(flag_description) AS flag_description FROM stage_flag
          WHERE flag_code IS NOT NULL GROUP BY flag_code)""",
    select="""
SELECT p.year, p.flag_code, n.flag_description, p.n_rows,
       p.n_rows / sum(p.n_rows) OVER (PARTITION BY p.year) AS share
FROM per_flag p LEFT JOIN names n ON n.flag_code = p.flag_code""",
)

TEMPERATURE_ANOMALY_BY_YEAR = _with(
    STAGE_TEMPERATURE_CTE,
    """
yearly AS (
  SELECT CAST(year(dt) AS INT) AS year, avg(average_temperature) AS mean_temperature,
         count(average_temperature) AS n_months
  FROM stage_temperature WHERE country = 'Calvera' GROUP BY 1
)""",
    select="""
SELECT year, mean_temperature,
       mean_temperature - avg(CASE WHEN year BETWEEN 1961 AND 1990 THEN mean_temperature END) OVER ()
         AS anomaly,
       n_months
FROM yearly""",
)

LAGGED_INDEX_CORRELATION = _with(
    *_CHAIN,
    _YEARLY_TOTALS,
    """
lags AS (SELECT unnest([0, 1, 2, 3]) AS lag, year, value FROM agri_chem_prod_index),
shifted AS (SELECT lag, year + lag AS year, value AS index_value FROM lags)""",
    select=f"""
SELECT s.lag, {_corr('y.total', 's.index_value')} AS corr_index,
       CAST(regr_count(y.total, s.index_value) AS BIGINT) AS n_years
FROM yearly y JOIN shifted s ON s.year = y.year
GROUP BY s.lag""",
)

PRODUCTION_CLIMATE_REGRESSION = _with(
    *_CHAIN,
    _YEARLY_TOTALS,
    """
complete AS (
  SELECT y.total, t.average_temperature AS x1, c.value AS x2
  FROM yearly y
  LEFT JOIN temperature t ON t.year = y.year
  LEFT JOIN agri_chem_prod_index c ON c.year = y.year
  WHERE y.total IS NOT NULL AND t.average_temperature IS NOT NULL AND c.value IS NOT NULL
),
m AS (
  SELECT count(*) AS n, var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12,
         covar_pop(x1, total) AS s1y, covar_pop(x2, total) AS s2y, var_pop(total) AS syy,
         avg(total) AS my, avg(x1) AS m1, avg(x2) AS m2
  FROM complete
),
fit AS (
  SELECT *, s11 * s22 - s12 * s12 AS det,
         n >= 4 AND s11 > 0 AND s22 > 0 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22 AS ok
  FROM m
)""",
    select="""
SELECT CAST(n AS BIGINT) AS n_years,
       CASE WHEN ok THEN my - (s22 * s1y - s12 * s2y) / det * m1 - (s11 * s2y - s12 * s1y) / det * m2 END AS b0,
       CASE WHEN ok THEN (s22 * s1y - s12 * s2y) / det END AS b1,
       CASE WHEN ok THEN (s11 * s2y - s12 * s1y) / det END AS b2,
       CASE WHEN ok AND syy > 0
            THEN ((s22 * s1y - s12 * s2y) / det * s1y + (s11 * s2y - s12 * s1y) / det * s2y) / syy END AS r2
FROM fit""",
)

CSV_SKIP_HEADER_LINES = STAGE_TEMPERATURE.replace("WHERE line_no > 1", "WHERE line_no > 3")

_SETTLED = """
figures AS (
  SELECT *, coalesce(note = 'Revised figure', false) AS revised,
         max(CASE WHEN value IS NOT NULL AND note = 'Revised figure' THEN 1 ELSE 0 END)
           OVER (PARTITION BY area_code, item_code, element_code, year) = 1 AS has_revised
  FROM crop_observations),
pairs AS (
  SELECT DISTINCT area_code, item_code, element_code, year, value, unit, has_revised FROM figures
  WHERE value IS NOT NULL AND revised = has_revised),
counted AS (
  SELECT area_code, item_code, element_code, year, count(*) AS n_pairs, min(value) AS value, min(unit) AS unit,
         bool_or(has_revised) AS has_revised
  FROM pairs GROUP BY ALL),
settled AS (
  SELECT o.area_code, o.item_code, o.element_code, o.year,
         CASE WHEN n_pairs = 1 THEN c.value END AS value, CASE WHEN n_pairs = 1 THEN c.unit END AS unit,
         CASE WHEN n_pairs IS NULL THEN 'missing' WHEN n_pairs > 1 THEN 'conflict'
              WHEN has_revised THEN 'revised' ELSE 'reported' END AS state,
         o.n_rows
  FROM (SELECT area_code, item_code, element_code, year, count(*) AS n_rows FROM crop_observations GROUP BY ALL) o
  LEFT JOIN counted c USING (area_code, item_code, element_code, year))"""

SETTLE_CROP_OBSERVATIONS = _with(_SETTLED, select="SELECT * FROM settled")

PRODUCTION_CHANGE_BY_CAUSE = _with(
    _SETTLED,
    """
years AS (
  SELECT p.area_code, p.item_code, p.year, p.value AS p, a.value AS a, p.value / a.value AS y,
         row_number() OVER (PARTITION BY p.area_code, p.item_code ORDER BY p.year) AS n
  FROM settled p JOIN settled a USING (area_code, item_code, year)
  WHERE p.element_code = 51 AND a.element_code = 31 AND p.value IS NOT NULL AND a.value > 0)""",
    select="""
SELECT t.area_code, t.item_code, min(t.year) AS first_year, max(t.year) AS last_year, count(*) AS n_years,
       arg_max(t.p, t.year) - arg_min(t.p, t.year) AS change,
       sum((t.a - b.a) * (t.y + b.y) / 2) AS area_effect, sum((t.y - b.y) * (t.a + b.a) / 2) AS yield_effect
FROM years t LEFT JOIN years b ON b.area_code = t.area_code AND b.item_code = t.item_code AND b.n = t.n - 1
GROUP BY t.area_code, t.item_code HAVING count(*) >= 2""",
)

# Query name -> reference SQL.
QUERIES = {
    "stage_temperature": STAGE_TEMPERATURE,
    "stage_flags": STAGE_FLAGS,
    "extract_chem_series": EXTRACT_CHEM_SERIES,
    "build_temperature_dim": BUILD_TEMPERATURE_DIM,
    "build_chem_index_dim": BUILD_CHEM_INDEX_DIM,
    "build_item_dim": BUILD_ITEM_DIM,
    "build_element_dim": BUILD_ELEMENT_DIM,
    "build_flag_dim": BUILD_FLAG_DIM,
    "build_crop_fact": BUILD_CROP_FACT,
    "production_trend": PRODUCTION_TREND,
    "top_items": TOP_ITEMS,
    "top_items_by_year": TOP_ITEMS_BY_YEAR,
    "production_correlation": PRODUCTION_CORRELATION,
    "production_correlation_by_item": PRODUCTION_CORRELATION_BY_ITEM,
    "production_trend_by_area": PRODUCTION_TREND_BY_AREA,
    "top_items_by_area": TOP_ITEMS_BY_AREA,
    "fact_years_missing_dimensions": FACT_YEARS_MISSING_DIMENSIONS,
    "trend_slope_by_item": TREND_SLOPE_BY_ITEM,
    "yearly_item_element_totals": YEARLY_ITEM_ELEMENT_TOTALS,
    "chem_index_history_split": CHEM_INDEX_HISTORY_SPLIT,
    "denormalized_fact_view": DENORMALIZED_FACT_VIEW,
    "replicated_dimension_join": REPLICATED_DIMENSION_JOIN,
    "filter_area_year_range": FILTER_AREA_YEAR_RANGE,
    "distinct_crop_observations": DISTINCT_CROP_OBSERVATIONS,
    "number_all_observations": NUMBER_ALL_OBSERVATIONS,
    "element_unit_conflicts": ELEMENT_UNIT_CONFLICTS,
    "list_item_name_conflicts": LIST_ITEM_NAME_CONFLICTS,
    "area_name_variants": AREA_NAME_VARIANTS,
    "list_orphan_flags": LIST_ORPHAN_FLAGS,
    "duplicate_observation_report": DUPLICATE_OBSERVATION_REPORT,
    "late_temperature_corrections": LATE_TEMPERATURE_CORRECTIONS,
    "temperature_by_country_year": TEMPERATURE_BY_COUNTRY_YEAR,
    "crop_null_profile": CROP_NULL_PROFILE,
    "gate_staging_counts": GATE_STAGING_COUNTS,
    "stage_sources": STAGE_SOURCES,
    "gate_dimension_counts": GATE_DIMENSION_COUNTS,
    "gate_fact_counts": GATE_FACT_COUNTS,
    "check_dimension_keys": CHECK_DIMENSION_KEYS,
    "check_year_unique_for_lookup": CHECK_YEAR_UNIQUE_FOR_LOOKUP,
    "check_fact_not_null": CHECK_FACT_NOT_NULL,
    "check_fact_foreign_keys": CHECK_FACT_FOREIGN_KEYS,
    "scan_series_catalog": SCAN_SERIES_CATALOG,
    "flatten_all_series": FLATTEN_ALL_SERIES,
    "parse_auto_timestamps": PARSE_AUTO_TIMESTAMPS,
    "replace_invalid_utf8": REPLACE_INVALID_UTF8,
    "csv_skip_header_lines": CSV_SKIP_HEADER_LINES,
    "yield_consistency_check": YIELD_CONSISTENCY_CHECK,
    "flag_mix_by_year": FLAG_MIX_BY_YEAR,
    "temperature_anomaly_by_year": TEMPERATURE_ANOMALY_BY_YEAR,
    "lagged_index_correlation": LAGGED_INDEX_CORRELATION,
    "production_climate_regression": PRODUCTION_CLIMATE_REGRESSION,
    "settle_crop_observations": SETTLE_CROP_OBSERVATIONS,
    "production_change_by_cause": PRODUCTION_CHANGE_BY_CAUSE,
}
