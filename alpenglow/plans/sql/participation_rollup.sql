-- One row per (committee, winter edition 1992-2022): modal team label (ties to the
-- smallest), distinct athlete names and medal rows by colour.
WITH scoped AS (
    SELECT noc AS noc_code, year, team, name, medal
    FROM athlete_entries
    WHERE season = 'Winter' AND year BETWEEN 1992 AND 2022
      AND noc IS NOT NULL AND noc NOT IN ('IOA', 'AHO')
), team_counts AS (
    SELECT noc_code, year, team, count(*) AS n
    FROM scoped WHERE team IS NOT NULL GROUP BY noc_code, year, team
), modal AS (
    SELECT noc_code, year, team AS team_name FROM (
        SELECT *, row_number() OVER (PARTITION BY noc_code, year ORDER BY n DESC, team) AS rn
        FROM team_counts) WHERE rn = 1
), agg AS (
    SELECT noc_code, year,
           count(DISTINCT name) AS n_athletes,
           count(*) FILTER (WHERE medal = 'Gold') AS gold,
           count(*) FILTER (WHERE medal = 'Silver') AS silver,
           count(*) FILTER (WHERE medal = 'Bronze') AS bronze
    FROM scoped GROUP BY noc_code, year
)
SELECT a.noc_code, a.year, m.team_name, a.n_athletes, a.gold, a.silver, a.bronze,
       a.gold + a.silver + a.bronze AS total_medals
FROM agg a LEFT JOIN modal m USING (noc_code, year)
