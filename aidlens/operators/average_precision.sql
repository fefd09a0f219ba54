-- Step-sum average precision over distinct score thresholds per model and year.
WITH staging AS ({{build_cohort_staging}}),
latest AS (
  SELECT model_version, anio, mrun, arg_max(probability, (scored_at, probability)) AS probability
  FROM batch_scores WHERE probability IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT l.model_version, l.anio, l.probability AS p, st.obtuvo_beneficio_raw AS y
  FROM latest l JOIN staging st ON l.anio = st.anio AND l.mrun = st.mrun WHERE st.obtuvo_beneficio_raw IS NOT NULL
),
d AS (
  SELECT model_version, anio, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM s GROUP BY ALL
),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_version, anio) AS positives
  FROM d WINDOW w AS (PARTITION BY model_version, anio ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_version, anio, max(positives) AS positives,
       CASE WHEN max(positives) > 0 THEN sum(pos * tp / (tp + fp)) / max(positives) END AS average_precision
FROM c GROUP BY ALL
