"""Reference SQL (DuckDB dialect) for the census jobs."""


def _pct(c: str) -> str:
    return f"TRY_CAST(trim(replace({c}, '%', ''), ' \t\r\n') AS DOUBLE)"


CLEAN_CENSUS_CTE = f"""
parsed AS (
  SELECT area, total_pop, {_pct('hispanic')} AS hispanic, {_pct('white')} AS white,
         {_pct('black')} AS black, {_pct('native')} AS native, {_pct('asian')} AS asian,
         {_pct('pacific')} AS pacific_raw,
         TRY_CAST(regexp_replace(income, '[$,\\s]', '', 'g') AS DECIMAL(18,2)) AS income,
         TRY_CAST(regexp_extract(gender_pop, '^\\s*(\\d*)M_(\\d*)F\\s*$', 1) AS BIGINT) AS men,
         TRY_CAST(regexp_extract(gender_pop, '^\\s*(\\d*)M_(\\d*)F\\s*$', 2) AS BIGINT) AS women_raw
  FROM census_rows
),
clean AS (
  SELECT DISTINCT area, total_pop, hispanic, white, black, native, asian,
         coalesce(pacific_raw, 100.0::DOUBLE - (hispanic + white + black + native + asian)) AS pacific,
         income, men, coalesce(women_raw, total_pop - men) AS women
  FROM parsed
)"""

CLEAN_CENSUS = f"WITH {CLEAN_CENSUS_CTE} SELECT * FROM clean"

_RACES = ["hispanic", "white", "black", "native", "asian", "pacific"]

CENSUS_RACE_HISTOGRAMS = f"""WITH {CLEAN_CENSUS_CTE},
vals AS ({" UNION ALL ".join(f"SELECT '{r}' AS race, {r}::DOUBLE AS v FROM clean" for r in _RACES)}),
r AS (SELECT race, min(v) AS lo0, max(v) AS hi0 FROM vals WHERE v IS NOT NULL GROUP BY race),
r2 AS (SELECT race, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
r3 AS (SELECT race, lo, (hi - lo) / 10.0::DOUBLE AS w FROM r2),
b AS (SELECT vals.race, least(floor((vals.v - r3.lo) / r3.w) + 1, 10) AS bin, count(*) AS n
      FROM vals JOIN r3 ON r3.race = vals.race WHERE vals.v IS NOT NULL GROUP BY 1, 2),
spine AS (SELECT race, lo, w, unnest(range(1, 11)) AS bin FROM r3)
SELECT spine.race, CAST(spine.bin AS INTEGER) AS bin, lo + (spine.bin - 1) * w AS lower,
       lo + spine.bin * w AS upper, CAST(coalesce(b.n, 0) AS BIGINT) AS count
FROM spine LEFT JOIN b ON b.race = spine.race AND b.bin = spine.bin"""


def _weighted(c: str) -> str:
    return (f"sum({c}::DOUBLE * total_pop::DOUBLE) / "
            f"sum(CASE WHEN {c} IS NOT NULL THEN total_pop::DOUBLE END) AS {c}")


CENSUS_STATE_ROLLUP = f"""WITH {CLEAN_CENSUS_CTE}
SELECT trim(string_split(area, ',')[-1]) AS state, CAST(count(*) AS BIGINT) AS counties,
       CAST(sum(total_pop) AS BIGINT) AS total_pop,
       {", ".join(_weighted(r) for r in _RACES)},
       sum(income::DOUBLE * total_pop::DOUBLE) / sum(CASE WHEN income IS NOT NULL THEN total_pop::DOUBLE END) AS mean_income,
       CAST(sum(men) AS BIGINT) AS men, CAST(sum(women) AS BIGINT) AS women
FROM clean GROUP BY trim(string_split(area, ',')[-1])"""
