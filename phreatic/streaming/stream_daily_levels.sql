-- Counts and levels per series and local day.
-- uses: typed_readings
SELECT series_id, timezone('Europe/Amsterdam', timezone('UTC', instant))::DATE AS local_day,
       count(*) AS reading_count, count(*) - count(level) AS missing_count,
       count(*) FILTER (rejected) AS rejected_count, min(level) FILTER (NOT rejected) AS min_level,
       max(level) FILTER (NOT rejected) AS max_level, avg(level) FILTER (NOT rejected) AS mean_level
FROM (SELECT DISTINCT * FROM typed_readings) WHERE instant IS NOT NULL GROUP BY ALL
