"""Reference SQL (DuckDB dialect) for the ledger jobs."""

SALES_CTE = """
pieces AS (
  SELECT file_name, unnest(parts) AS rec, generate_subscripts(parts, 1) AS pos
  FROM (SELECT file_name, string_split(replace(content, ';,;', chr(1)), ',') AS parts FROM ledger_files)
),
records AS (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY pos) - 1 AS INTEGER) AS record_no,
         replace(rec, chr(1), ';,;') AS record_text,
         list_transform(string_split(rec, chr(1)), lambda f: trim(f, ' \t\r\n')) AS fields
  FROM pieces WHERE trim(rec, ' \t\r\n') <> ''
),
sales AS (
  SELECT file_name, record_no, fields[1] AS customer,
         TRY_CAST(regexp_replace(fields[2], '[$\\s]', '', 'g') AS DECIMAL(18,2)) AS price,
         list_transform(string_split(fields[3], '&'), lambda c: trim(c, ' \t\r\n')) AS colours,
         CAST(try_strptime(fields[4], '%m/%d/%y') AS DATE) AS sale_date
  FROM records WHERE len(fields) = 4
)"""

PARSE_LEDGER = f"WITH {SALES_CTE} SELECT * FROM sales"

LEDGER_REPORT = f"""WITH {SALES_CTE},
entries AS (SELECT file_name, record_no, price, unnest(colours) AS colour FROM sales),
per_sale AS (SELECT file_name, record_no, colour, count(*) AS units, any_value(price) AS price
             FROM entries GROUP BY file_name, record_no, colour),
per_colour AS (SELECT colour, sum(units) AS units, sum(price) AS revenue FROM per_sale GROUP BY colour),
listed AS (SELECT * FROM (VALUES ('white', 0), ('black', 1), ('red', 2), ('blue', 3), ('green', 4),
                                 ('yellow', 5), ('purple', 6)) t(colour, o))
SELECT listed.colour, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM listed LEFT JOIN per_colour ON per_colour.colour = listed.colour ORDER BY o"""

LEDGER_DAILY_REVENUE = f"""WITH {SALES_CTE}
SELECT sale_date, CAST(count(*) AS BIGINT) AS sales, CAST(sum(price) AS DECIMAL(18,2)) AS revenue,
       CAST(count(DISTINCT customer) AS BIGINT) AS customers
FROM sales GROUP BY sale_date"""

LEDGER_REJECTS = f"""WITH {SALES_CTE}
SELECT file_name, record_no, record_text, CAST(len(fields) AS INTEGER) AS field_count
FROM records WHERE len(fields) <> 4"""

LEDGER_CUSTOMER_HISTORY = f"""WITH {SALES_CTE},
colours AS (
  SELECT customer, list_sort(list(colour)) AS colours
  FROM (SELECT DISTINCT customer, unnest(colours) AS colour FROM sales) GROUP BY customer
)
SELECT s.customer, CAST(count(*) AS BIGINT) AS sales, CAST(sum(price) AS DECIMAL(18,2)) AS revenue,
       coalesce(any_value(c.colours), []::VARCHAR[]) AS colours, min(sale_date) AS first_sale,
       max(sale_date) AS last_sale
FROM sales s LEFT JOIN colours c ON c.customer IS NOT DISTINCT FROM s.customer
GROUP BY s.customer"""
