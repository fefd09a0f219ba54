-- Confusion counts and metrics at 0.42 of the latest recorded scores against resolved labels.
WITH staging AS ({{build_cohort_staging}}),
latest AS (
  SELECT model_version, anio, mrun, arg_max(probability, (scored_at, probability)) AS probability
  FROM batch_scores WHERE probability IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT l.model_version, l.anio, l.probability >= 0.42 AS pred, st.obtuvo_beneficio_raw = 1 AS y
  FROM latest l JOIN staging st ON l.anio = st.anio AND l.mrun = st.mrun WHERE st.obtuvo_beneficio_raw IS NOT NULL
),
c AS (
  SELECT model_version, anio, count(*) AS n, count(*) FILTER (WHERE pred AND y) AS tp,
         count(*) FILTER (WHERE pred AND NOT y) AS fp, count(*) FILTER (WHERE NOT pred AND NOT y) AS tn,
         count(*) FILTER (WHERE NOT pred AND y) AS fn
  FROM s GROUP BY ALL
),
m AS (
  SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS spec
  FROM c
)
SELECT model_version, anio, CAST(0.42 AS DOUBLE) AS threshold, n, tp, fp, tn, fn, recall, precision,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       1 - recall AS fnr, (tp + tn) / n AS accuracy, (recall + spec) / 2 AS balanced_accuracy
FROM m
