-- The frozen model's metrics at 0.42 with AUC and average precision, per scored year.
WITH m AS ({{threshold_metrics}}),
auc AS ({{roc_auc}}),
ap AS ({{average_precision}})
SELECT m.model_version, m.anio, m.n, auc.positives, m.tp, m.fp, m.tn, m.fn, m.recall, m.precision, m.f1, m.fnr,
       m.accuracy, m.balanced_accuracy, auc.roc_auc, ap.average_precision
FROM m JOIN auc USING (model_version, anio) JOIN ap USING (model_version, anio)
WHERE m.model_version = 'forest-2024a'
