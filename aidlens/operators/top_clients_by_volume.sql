-- Ten busiest clients per day of scoring requests (first-logged row per request id).
WITH first AS (
  SELECT request_id, arg_min(x_forwarded_for, (logged_at, received_at, body)) AS xff,
         arg_min(peer_host, (logged_at, received_at, body)) AS peer,
         arg_min(received_at, (logged_at, received_at, body)) AS received_at
  FROM score_requests GROUP BY request_id
),
c AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS request_date,
         CASE WHEN xff IS NOT NULL AND xff <> ''
              THEN regexp_replace(split_part(xff, ',', 1), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')
              WHEN peer IS NOT NULL THEN peer ELSE 'unknown' END AS client
  FROM first
),
g AS (SELECT request_date, client, count(*) AS requests FROM c GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY requests DESC, client) AS rank,
         sum(requests) OVER (PARTITION BY request_date) AS day
  FROM g
)
SELECT request_date, CAST(rank AS INTEGER) AS rank, client, requests, round(requests / day, 6) AS share
FROM r WHERE rank <= 10
