"""Reference SQL (DuckDB dialect) for the survey jobs with exact answers.

Imputation, the experience bins built on it, the hashed split and the
approximate quantiles have no exact SQL form; their tests compare with a
direct NumPy computation or with exact quantiles instead.
"""

_COLUMNS = ["respondent_id", "year", "country", "employment", "dev_type", "undergrad_major",
            "years_code_pro", "converted_comp", "new_job_hunt", "new_job_hunt_research", "new_learn"]

SURVEY_NULL_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS present, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS missing, "
    f"100.0::DOUBLE * (count(*) - count({c})) / count(*) AS missing_pct, "
    f"coalesce(100.0::DOUBLE * (count(*) - count({c})) / count(*) > 60, false) AS sparse FROM dev_survey"
    for c in _COLUMNS)

SURVEY_MISSINGNESS = """SELECT country, CAST(count(*) AS BIGINT) AS respondents,
  CAST(count(*) FILTER (WHERE employment IS NULL) AS BIGINT) AS missing_employment,
  CAST(count(*) FILTER (WHERE dev_type IS NULL) AS BIGINT) AS missing_dev_type
FROM dev_survey WHERE country IS NOT NULL GROUP BY country"""

_ANSWERED = "SELECT * FROM dev_survey WHERE employment IS NOT NULL AND dev_type IS NOT NULL"

SURVEY_EMPLOYMENT_BY_COUNTRY = f"""SELECT country, employment, CAST(count(*) AS BIGINT) AS respondents
FROM ({_ANSWERED}) WHERE country IS NOT NULL GROUP BY country, employment"""

SURVEY_ROLES = f"""WITH a AS ({_ANSWERED}),
roles AS (
  SELECT country, 'BackEnd' AS role FROM a WHERE contains(dev_type, 'back-end')
  UNION ALL SELECT country, 'FrontEnd' FROM a WHERE contains(dev_type, 'front-end')
  UNION ALL SELECT country, 'FullStack' FROM a WHERE contains(dev_type, 'full-stack')
  UNION ALL SELECT country, 'Mobile' FROM a WHERE contains(dev_type, 'mobile')
  UNION ALL SELECT country, 'Admin' FROM a WHERE contains(dev_type, 'administrator')
)
SELECT country, role, CAST(count(*) AS BIGINT) AS respondents FROM roles
WHERE country IS NOT NULL GROUP BY country, role"""

SURVEY_MAJORS = f"""WITH a AS ({_ANSWERED}),
filled AS (
  SELECT year, lower(first_value(undergrad_major IGNORE NULLS) OVER (
           PARTITION BY respondent_id ORDER BY year
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS m
  FROM a
),
cats AS (
  SELECT year, 'SocSci' AS category FROM filled WHERE contains(m, 'social science')
  UNION ALL SELECT year, 'NatSci' FROM filled WHERE contains(m, 'natural science')
  UNION ALL SELECT year, 'CompSci' FROM filled WHERE contains(m, 'computer science')
  UNION ALL SELECT year, 'Dev' FROM filled WHERE contains(m, 'development')
  UNION ALL SELECT year, 'OtherEng' FROM filled WHERE contains(m, 'another engineering')
  UNION ALL SELECT year, 'NoMajor' FROM filled WHERE contains(m, 'never declared')
)
SELECT year, category, CAST(count(*) AS BIGINT) AS respondents FROM cats GROUP BY year, category"""

MISSING_MAJOR_BY_YEAR = f"""SELECT year, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE undergrad_major IS NULL) AS BIGINT) AS missing_major
FROM ({_ANSWERED}) GROUP BY year"""

SURVEY_EXPERIENCE_BOX_BY_YEAR = f"""WITH a AS ({_ANSWERED}),
vals AS (
  SELECT year, 'years_code_pro' AS measure, years_code_pro::DOUBLE AS v FROM a WHERE years_code_pro IS NOT NULL
  UNION ALL SELECT year, 'converted_comp', converted_comp::DOUBLE FROM a WHERE converted_comp IS NOT NULL
),
q AS (
  SELECT year, measure, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY year, measure
),
w AS (
  SELECT q.year, q.measure, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM vals JOIN q ON q.year = vals.year AND q.measure = vals.measure GROUP BY q.year, q.measure
)
SELECT q.year, q.measure, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
       CAST((SELECT count(*) FROM vals WHERE vals.year = q.year AND vals.measure = q.measure
              AND (v < w.lower_whisker OR v > w.upper_whisker)) AS BIGINT) AS outliers
FROM q JOIN w ON w.year = q.year AND w.measure = q.measure"""

SURVEY_PAY_BY_ROLE_AND_COUNTRY = f"""WITH a AS ({_ANSWERED}),
roles AS (
  SELECT country, converted_comp, 'BackEnd' AS role FROM a WHERE contains(dev_type, 'back-end')
  UNION ALL SELECT country, converted_comp, 'FrontEnd' FROM a WHERE contains(dev_type, 'front-end')
  UNION ALL SELECT country, converted_comp, 'FullStack' FROM a WHERE contains(dev_type, 'full-stack')
  UNION ALL SELECT country, converted_comp, 'Mobile' FROM a WHERE contains(dev_type, 'mobile')
  UNION ALL SELECT country, converted_comp, 'Admin' FROM a WHERE contains(dev_type, 'administrator')
)
SELECT country, role, CAST(count(converted_comp) AS BIGINT) AS respondents,
       quantile_cont(converted_comp::DOUBLE, 0.5) AS median_pay
FROM roles WHERE country IS NOT NULL AND converted_comp IS NOT NULL GROUP BY country, role"""

# The prepared survey without the imputed numbers.
PREPARED_SURVEY_TEXTS = """
SELECT respondent_id, year, country, employment, dev_type,
       first_value(undergrad_major IGNORE NULLS) OVER (PARTITION BY respondent_id ORDER BY year
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS undergrad_major,
       years_code_pro IS NULL AS experience_imputed, converted_comp IS NULL AS pay_imputed
FROM dev_survey WHERE employment IS NOT NULL AND dev_type IS NOT NULL"""
