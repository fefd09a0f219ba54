-- Share of correctly ordered (positive, negative) pairs per model and year, ties half.
WITH staging AS ({{build_cohort_staging}}),
latest AS (
  SELECT model_version, anio, mrun, arg_max(probability, (scored_at, probability)) AS probability
  FROM batch_scores WHERE probability IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT l.model_version, l.anio, l.probability AS p, st.obtuvo_beneficio_raw AS y
  FROM latest l JOIN staging st ON l.anio = st.anio AND l.mrun = st.mrun WHERE st.obtuvo_beneficio_raw IS NOT NULL
),
pairs AS (
  SELECT a.model_version, a.anio, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS w
  FROM s a JOIN s b ON a.model_version = b.model_version AND a.anio = b.anio AND a.y = 1 AND b.y = 0
  GROUP BY ALL
),
cnt AS (
  SELECT model_version, anio, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives
  FROM s GROUP BY ALL
)
SELECT c.model_version, c.anio, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN p.w / (c.positives * c.negatives) END AS roc_auc
FROM cnt c LEFT JOIN pairs p USING (model_version, anio)
