"""Reference SQL (DuckDB dialect) for the schema report, from the catalog of the views."""

TABLE_SCHEMA_REPORT = """SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
  CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'VARCHAR[]' THEN 'array<string>' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('bike_trips', 'weather_daily', 'students', 'career_paths', 'student_jobs',
  'funnel_steps', 'census_rows', 'dev_survey', 'domain_lines', 'clickstream', 'ledger_files',
  'gamer_availability')"""
