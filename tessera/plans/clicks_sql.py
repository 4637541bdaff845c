"""Reference SQL (DuckDB dialect) for the clickstream jobs."""

TOP_REFERRERS = """WITH target AS (
  SELECT resource FROM clickstream GROUP BY resource ORDER BY sum(click_count) DESC, resource LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY click_count DESC, referrer, link_category, language_code) AS INTEGER) AS rank,
       referrer, resource, link_category, language_code, click_count
FROM clickstream WHERE resource = (SELECT resource FROM target)
ORDER BY rank LIMIT 10"""

CLICKS_BY_CATEGORY = """SELECT link_category, CAST(sum(click_count) AS BIGINT) AS clicks
FROM clickstream GROUP BY link_category"""

EXPORT_INTERNAL_LINKS = """SELECT referrer AS source_page, resource AS target_page, click_count
FROM clickstream WHERE link_category = 'link'"""

TOP_SEARCH_LANDING_PAGES = """SELECT language_code, CAST(rank AS INTEGER) AS rank, resource, search_clicks FROM (
  SELECT language_code, resource, CAST(sum(click_count) AS BIGINT) AS search_clicks,
         row_number() OVER (PARTITION BY language_code ORDER BY sum(click_count) DESC, resource) AS rank
  FROM clickstream WHERE referrer = 'other-search' GROUP BY language_code, resource)
WHERE rank <= 10"""

CLICKS_LANGUAGE_MIX = """WITH per AS (
  SELECT resource, language_code, CAST(sum(click_count) AS BIGINT) AS clicks FROM clickstream GROUP BY resource, language_code
), pages AS (SELECT resource, CAST(sum(click_count) AS BIGINT) AS page_clicks FROM clickstream GROUP BY resource)
SELECT resource, language_code, clicks, page_clicks, CAST(clicks AS DOUBLE) / nullif(page_clicks, 0) AS share
FROM per JOIN pages USING (resource) ORDER BY page_clicks DESC, resource, clicks DESC, language_code"""

# Every page with internal links and the clicks that lead to it.
CLICKS_INTO_PAGES = """
SELECT page, CAST(sum(clicks) AS BIGINT) AS clicks_in FROM (
  SELECT resource AS page, click_count AS clicks FROM clickstream WHERE link_category = 'link'
  UNION ALL SELECT referrer, 0 FROM clickstream WHERE link_category = 'link')
GROUP BY page"""
