-- Variants with the five quality goals counted, ordered by AUC, balanced accuracy and F1.
WITH m AS (
  WITH staging AS ({{build_cohort_staging}}),
  latest AS (
    SELECT model_version, anio, mrun, arg_max(probability, (scored_at, probability)) AS probability
    FROM batch_scores WHERE probability IS NOT NULL GROUP BY ALL
  ),
  s AS (
    SELECT l.model_version, l.anio, l.probability >= 0.5 AS pred, st.obtuvo_beneficio_raw = 1 AS y
    FROM latest l JOIN staging st ON l.anio = st.anio AND l.mrun = st.mrun WHERE st.obtuvo_beneficio_raw IS NOT NULL
  ),
  c AS (
    SELECT model_version, anio, count(*) FILTER (WHERE pred AND y) AS tp, count(*) FILTER (WHERE pred AND NOT y) AS fp,
           count(*) FILTER (WHERE NOT pred AND NOT y) AS tn, count(*) FILTER (WHERE NOT pred AND y) AS fn
    FROM s GROUP BY ALL
  ),
  r AS (
    SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS spec
    FROM c
  )
  SELECT model_version, anio, recall, 1 - recall AS fnr, (recall + spec) / 2 AS balanced_accuracy,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM r
),
auc AS ({{roc_auc}}),
ap AS ({{average_precision}}),
j AS (
  SELECT m.model_version, m.anio, auc.roc_auc, ap.average_precision, m.balanced_accuracy, m.recall, m.f1, m.fnr,
         CAST(coalesce(auc.roc_auc >= 0.80, false) AS INT) + CAST(m.balanced_accuracy >= 0.75 AS INT)
           + CAST(m.recall >= 0.80 AS INT) + CAST(m.f1 >= 0.75 AS INT) + CAST(m.fnr <= 0.20 AS INT) AS goals_met
  FROM m JOIN auc USING (model_version, anio) JOIN ap USING (model_version, anio)
)
SELECT *, CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, balanced_accuracy DESC, f1 DESC, model_version, anio)
               AS INTEGER) AS position
FROM j
