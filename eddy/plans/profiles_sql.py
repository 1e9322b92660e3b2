"""DuckDB statement of the one-to-one profile join, used as a test oracle."""

SINGLE_JOIN_PROFILES_SQL = """
WITH g AS (SELECT person_id, gender FROM gender_events
           QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY event_time, gender NULLS LAST) = 1),
a AS (SELECT person_id, age FROM age_events
      QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY event_time, age NULLS LAST) = 1)
SELECT g.person_id, g.gender, a.age FROM g JOIN a ON g.person_id IS NOT DISTINCT FROM a.person_id
"""
