-- Each file's deliveries, which pauses of over 30 minutes separate.
WITH bursts AS (
    SELECT *, coalesce(received_at - lag(received_at) OVER in_time > INTERVAL 30 MINUTE, true) AS opens_delivery
    FROM (SELECT DISTINCT source_file, received_at FROM raw_socios)
    WINDOW in_time AS (PARTITION BY source_file ORDER BY received_at)
),
numbered AS (
    SELECT *, sum(opens_delivery::INTEGER) OVER (PARTITION BY source_file ORDER BY received_at) AS delivery FROM bursts
)
SELECT source_file, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS records,
       count(DISTINCT source_pos) AS positions, min(source_pos) AS first_pos, max(source_pos) AS last_pos
FROM raw_socios JOIN numbered USING (source_file, received_at)
GROUP BY source_file, delivery
