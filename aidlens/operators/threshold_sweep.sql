-- Threshold metrics at k/100 for k = 25..70 per model version and year.
WITH staging AS ({{build_cohort_staging}}),
latest AS (
  SELECT model_version, anio, mrun, arg_max(probability, (scored_at, probability)) AS probability
  FROM batch_scores WHERE probability IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT l.model_version, l.anio, l.probability AS p, st.obtuvo_beneficio_raw = 1 AS y
  FROM latest l JOIN staging st ON l.anio = st.anio AND l.mrun = st.mrun WHERE st.obtuvo_beneficio_raw IS NOT NULL
),
t AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(25, 71) r(k)),
c AS (
  SELECT s.model_version, s.anio, t.threshold,
         count(*) FILTER (WHERE p >= threshold AND y) AS tp, count(*) FILTER (WHERE p >= threshold AND NOT y) AS fp,
         count(*) FILTER (WHERE p < threshold AND NOT y) AS tn, count(*) FILTER (WHERE p < threshold AND y) AS fn
  FROM s, t GROUP BY ALL
),
m AS (
  SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS spec
  FROM c
)
SELECT model_version, anio, threshold, tp, fp, tn, fn, recall, precision,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       1 - recall AS fnr, (recall + spec) / 2 AS balanced_accuracy
FROM m
