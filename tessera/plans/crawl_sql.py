"""Reference SQL (DuckDB dialect) for the crawl-domain jobs."""

DOMAINS_CTE = """
lines AS (SELECT DISTINCT line FROM domain_lines),
fields AS (SELECT string_split(regexp_replace(line, '[\r ]+$', ''), chr(9)) AS f FROM lines),
domains AS (
  SELECT DISTINCT CAST(f[1] AS BIGINT) AS site_id, lower(f[2]) AS domain, lower(f[3]) AS top_level_domain,
         CAST(f[4] AS BIGINT) AS num_subdomains
  FROM fields
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND f[2] <> '' AND f[3] <> '' AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
)"""

INGEST_DOMAIN_LINES = f"WITH {DOMAINS_CTE} SELECT * FROM domains"

DOMAINS_PER_TLD = f"""WITH {DOMAINS_CTE}
SELECT CAST(row_number() OVER (ORDER BY domains DESC, top_level_domain) AS INTEGER) AS rank,
       top_level_domain, domains
FROM (SELECT top_level_domain, CAST(count(DISTINCT site_id) AS BIGINT) AS domains
      FROM domains GROUP BY top_level_domain)
ORDER BY rank LIMIT 10"""

SUBDOMAINS_PER_TLD = f"""WITH {DOMAINS_CTE}
SELECT CAST(row_number() OVER (ORDER BY subdomains DESC, top_level_domain) AS INTEGER) AS rank,
       top_level_domain, subdomains
FROM (SELECT top_level_domain, CAST(sum(num_subdomains) AS BIGINT) AS subdomains
      FROM domains GROUP BY top_level_domain)
ORDER BY rank LIMIT 10"""

DOMAIN_LINE_REJECTS = """WITH lines AS (SELECT DISTINCT line FROM domain_lines),
fields AS (SELECT line, string_split(regexp_replace(line, '[\r ]+$', ''), chr(9)) AS f FROM lines)
SELECT line FROM fields
WHERE NOT coalesce(len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND f[2] <> '' AND f[3] <> '' AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false)"""

DOMAIN_DIRECTORY = f"""WITH {DOMAINS_CTE}
SELECT top_level_domain, domain, CAST(count(DISTINCT site_id) AS BIGINT) AS sites,
       CAST(sum(num_subdomains) AS BIGINT) AS subdomains
FROM domains GROUP BY top_level_domain, domain"""
