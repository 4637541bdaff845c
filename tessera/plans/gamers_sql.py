"""Reference SQL (DuckDB dialect) for the game-night jobs."""

_DAYS = """days AS (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3),
  ('Thursday', 4), ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) t(day, day_order))"""

DAY_AVAILABILITY = f"""WITH {_DAYS}
SELECT day, CAST(day_order AS INTEGER) AS day_order,
       CAST((SELECT count(*) FROM gamer_availability g WHERE list_contains(g.availability, days.day)) AS BIGINT) AS gamers
FROM days"""

PLAN_CTE = f"""{_DAYS},
c1 AS (SELECT day, day_order, (SELECT count(*) FROM gamer_availability g
                               WHERE list_contains(g.availability, days.day)) AS n FROM days),
r1 AS (SELECT day, n FROM c1 ORDER BY n DESC, day_order LIMIT 1),
c2 AS (SELECT day, day_order, (SELECT count(*) FROM gamer_availability g
                               WHERE list_contains(g.availability, days.day)
                                 AND NOT coalesce(list_contains(g.availability, (SELECT day FROM r1)), false)) AS n
       FROM days),
r2 AS (SELECT day, n FROM c2 ORDER BY n DESC, day_order LIMIT 1),
plan AS (SELECT 1 AS round, day, CAST(n AS BIGINT) AS attendees FROM r1
         UNION ALL SELECT 2, day, CAST(n AS BIGINT) FROM r2)"""

PLAN_GAME_NIGHTS = f"WITH {PLAN_CTE} SELECT * FROM plan"

GAME_NIGHT_INVITATIONS = f"""WITH {PLAN_CTE}
SELECT 1 AS round, gamer_id, name, (SELECT day FROM r1) AS day,
       printf('Dear %s, join us for board game night on %s. See you there!', name, (SELECT day FROM r1)) AS message
FROM gamer_availability WHERE list_contains(availability, (SELECT day FROM r1))
UNION ALL
SELECT 2, gamer_id, name, (SELECT day FROM r2),
       printf('Dear %s, join us for board game night on %s. See you there!', name, (SELECT day FROM r2))
FROM gamer_availability WHERE list_contains(availability, (SELECT day FROM r2))
  AND NOT coalesce(list_contains(availability, (SELECT day FROM r1)), false)"""
