-- Best F1 among thresholds with recall of at least 0.80, then balanced accuracy, precision, lower threshold.
WITH sweep AS ({{threshold_sweep}}),
r AS (
  SELECT *, recall >= 0.80 AS feasible,
         row_number() OVER (PARTITION BY model_version, anio
                            ORDER BY recall >= 0.80 DESC, f1 DESC, balanced_accuracy DESC, precision DESC, threshold) AS rn
  FROM sweep
)
SELECT model_version, anio, threshold, feasible, f1, recall, precision, balanced_accuracy FROM r WHERE rn = 1
