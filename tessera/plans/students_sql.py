"""Reference SQL (DuckDB dialect) for the learner pipeline jobs."""

_CONTACT = "CASE WHEN json_valid(replace(contact_info, '''', '\"')) THEN replace(contact_info, '''', '\"') END"

# Typed learners: contact parsed, numbers typed, ages; nothing removed.
TYPED_STUDENTS_CTE = f"""
contact AS (
  SELECT *, json_extract_string({_CONTACT}, '$.mailing_address') AS _addr,
         json_extract_string({_CONTACT}, '$.email') AS _email
  FROM students
),
typed AS (
  SELECT uuid, name, CAST(dob AS DATE) AS dob, sex,
         CAST(trunc(TRY_CAST(job_id AS DOUBLE)) AS INTEGER) AS job_id,
         CAST(trunc(TRY_CAST(num_course_taken AS DOUBLE)) AS INTEGER) AS num_course_taken,
         CAST(trunc(TRY_CAST(current_career_path_id AS DOUBLE)) AS INTEGER) AS current_career_path_id,
         TRY_CAST(time_spent_hrs AS DOUBLE) AS time_spent_hrs,
         CAST(floor(datediff('day', CAST(dob AS DATE), DATE '2024-01-01') / 365) AS INTEGER) AS age,
         CAST(floor(floor(datediff('day', CAST(dob AS DATE), DATE '2024-01-01') / 365) / 10) * 10 AS INTEGER) AS age_group,
         _email AS email,
         trim(string_split(_addr, ',')[1], ' ') AS street,
         trim(string_split(_addr, ',')[2], ' ') AS city,
         trim(string_split(_addr, ',')[3], ' ') AS state,
         trim(string_split(_addr, ',')[4], ' ') AS zip_code
  FROM contact
)"""

_TYPED_COLS = ("uuid, name, dob, sex, job_id, num_course_taken, current_career_path_id, "
               "time_spent_hrs, age, age_group, email, street, city, state, zip_code")

CLEAN_STUDENTS_CTE = f"""{TYPED_STUDENTS_CTE},
clean AS (
  SELECT uuid, name, dob, sex, job_id, num_course_taken,
         coalesce(current_career_path_id, 0) AS current_career_path_id,
         coalesce(time_spent_hrs, 0.0::DOUBLE) AS time_spent_hrs,
         age, age_group, email, street, city, state, zip_code
  FROM typed WHERE num_course_taken IS NOT NULL AND job_id IS NOT NULL
)"""

ENRICHED_CTE = f"""{CLEAN_STUDENTS_CTE},
paths AS (
  SELECT DISTINCT * FROM (
    SELECT career_path_id, career_path_name, hours_to_complete FROM career_paths
    UNION ALL SELECT 0::BIGINT, 'not applicable', 0::INTEGER)
),
jobs AS (SELECT DISTINCT job_id, job_category, avg_salary FROM student_jobs),
enriched AS (
  SELECT c.*, p.career_path_id, p.career_path_name, p.hours_to_complete,
         j.job_category, j.avg_salary
  FROM clean c
  LEFT JOIN paths p ON c.current_career_path_id = p.career_path_id
  LEFT JOIN jobs j ON c.job_id = j.job_id
)"""

CLEANSE_STUDENTS = f"WITH {CLEAN_STUDENTS_CTE} SELECT * FROM clean"

INCOMPLETE_STUDENTS = f"""WITH {TYPED_STUDENTS_CTE}
SELECT {_TYPED_COLS},
       CASE WHEN num_course_taken IS NULL THEN 'num_course_taken' ELSE 'job_id' END AS reason
FROM typed WHERE num_course_taken IS NULL OR job_id IS NULL"""

ENRICH_STUDENTS = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

LOAD_STUDENTS_INCREMENTAL = ENRICH_STUDENTS

STUDENTS_WITH_NULLS = """SELECT * FROM students
WHERE uuid IS NULL OR name IS NULL OR dob IS NULL OR sex IS NULL OR contact_info IS NULL
   OR job_id IS NULL OR num_course_taken IS NULL OR current_career_path_id IS NULL
   OR time_spent_hrs IS NULL"""

STUDENT_QUALITY_GATE = f"""WITH {ENRICHED_CTE},
checks AS (
  SELECT 'no_null_rows' AS "check", count(*) FILTER (WHERE uuid IS NULL OR name IS NULL OR dob IS NULL
      OR sex IS NULL OR job_id IS NULL OR num_course_taken IS NULL OR current_career_path_id IS NULL
      OR time_spent_hrs IS NULL OR age IS NULL OR age_group IS NULL OR email IS NULL OR street IS NULL
      OR city IS NULL OR state IS NULL OR zip_code IS NULL) AS violations FROM clean
  UNION ALL SELECT 'job_id_fk', count(*) FROM clean c WHERE c.job_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM student_jobs j WHERE j.job_id = c.job_id)
  UNION ALL SELECT 'career_path_fk', count(*) FROM clean c WHERE c.current_career_path_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM paths p WHERE p.career_path_id = c.current_career_path_id)
  UNION ALL SELECT 'unique_uuid', count(*) - count(DISTINCT uuid) FROM clean
)
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks"""

INCOMPLETE_STUDENT_PROFILE = f"""WITH {TYPED_STUDENTS_CTE},
longer AS (
  SELECT num_course_taken IS NULL AS inc, 'sex' AS attribute, sex AS value FROM typed
  UNION ALL SELECT num_course_taken IS NULL, 'job_id', CAST(job_id AS VARCHAR) FROM typed
  UNION ALL SELECT num_course_taken IS NULL, 'age_group', CAST(age_group AS VARCHAR) FROM typed
),
per AS (
  SELECT attribute, value, count(*) AS n_all, count(*) FILTER (WHERE inc) AS n_inc
  FROM longer GROUP BY attribute, value
),
shares AS (
  SELECT attribute, value, n_all::DOUBLE / sum(n_all) OVER (PARTITION BY attribute) AS all_share,
         nullif(n_inc, 0)::DOUBLE / sum(n_inc) OVER (PARTITION BY attribute) AS incomplete_share
  FROM per
)
SELECT * FROM shares WHERE value IS NOT NULL"""

CAREER_PATH_PROGRESS = f"""WITH {ENRICHED_CTE}
SELECT career_path_id, career_path_name, CAST(count(*) AS BIGINT) AS students,
       avg(time_spent_hrs) AS mean_time_spent_hrs,
       avg(time_spent_hrs / nullif(hours_to_complete, 0)::DOUBLE) AS mean_progress,
       avg(num_course_taken) AS mean_courses
FROM enriched GROUP BY career_path_id, career_path_name"""

STUDENTS_BY_AGE_GROUP = f"""WITH {CLEAN_STUDENTS_CTE}
SELECT age_group, sex, CAST(count(*) AS BIGINT) AS students FROM clean GROUP BY age_group, sex"""

CAREER_PATH_COMPLETION_BY_AGE_GROUP = f"""WITH {ENRICHED_CTE}
SELECT career_path_id, age_group, CAST(count(*) AS BIGINT) AS students,
       avg(time_spent_hrs / nullif(hours_to_complete, 0)::DOUBLE) AS mean_progress
FROM enriched GROUP BY career_path_id, age_group"""
