-- Share of GETs per UTC hour that found a value.
WITH ops AS (
  SELECT seq, ts, received_at, replica, op, coalesce(key, 'testkey') AS key,
         CASE WHEN op = 'SET' THEN coalesce(value, 'hello') ELSE value END AS value
  FROM (SELECT DISTINCT ON (seq) * FROM kv_ops_log)
),
seg AS (
  SELECT *, sum(CASE WHEN op = 'SET' THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS segno
  FROM ops
),
st AS (
  SELECT *, first_value(CASE WHEN op = 'SET' THEN value END)
              OVER (PARTITION BY key, segno ORDER BY seq ROWS UNBOUNDED PRECEDING) AS base,
         sum(CASE WHEN op = 'INCR' THEN 1 ELSE 0 END)
              OVER (PARTITION BY key, segno ORDER BY seq ROWS UNBOUNDED PRECEDING) AS k
  FROM seg
),
num AS (
  SELECT *, CASE WHEN regexp_full_match(base, '0|-?[1-9][0-9]*')
                 THEN CAST(TRY_CAST(base AS BIGINT) AS HUGEINT) END AS b
  FROM st
),
replayed AS (
  SELECT seq, ts, op, key, value,
    CASE WHEN base IS NULL THEN CASE WHEN k > 0 THEN CAST(k AS VARCHAR) END
         WHEN b IS NOT NULL THEN CAST(b + least(CAST(k AS HUGEINT), 9223372036854775807 - b) AS VARCHAR)
         ELSE base END AS held,
    CASE WHEN op = 'INCR' THEN
           CASE WHEN base IS NULL THEN CAST(k AS VARCHAR)
                WHEN b IS NOT NULL AND b + k <= 9223372036854775807 THEN CAST(b + k AS VARCHAR) END
    END AS incr_answer
  FROM num
),
answered AS (
  SELECT *, CASE WHEN op = 'SET' THEN value WHEN op = 'INCR' THEN incr_answer ELSE held END AS answer,
         (op = 'SET' OR (op = 'INCR' AND incr_answer IS NOT NULL)) AS stored
  FROM replayed
)
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS get_count,
       count_if(answer IS NOT NULL) AS hit_count, count_if(answer IS NOT NULL) / count(*) AS hit_ratio
FROM answered WHERE op = 'GET' GROUP BY 1 ORDER BY 1
