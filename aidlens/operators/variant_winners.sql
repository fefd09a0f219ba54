-- Winning variants per year by best AUC, best recall and most goals met.
WITH b AS ({{leaderboard_goals}}),
w AS (
  SELECT anio, model_version, roc_auc, recall, goals_met,
         row_number() OVER (PARTITION BY anio ORDER BY roc_auc DESC NULLS LAST, model_version) AS r_auc,
         row_number() OVER (PARTITION BY anio ORDER BY recall DESC, fnr, roc_auc DESC NULLS LAST, model_version) AS r_rec,
         row_number() OVER (PARTITION BY anio ORDER BY goals_met DESC, balanced_accuracy DESC, f1 DESC,
                                                     roc_auc DESC NULLS LAST, model_version) AS r_goal
  FROM b WHERE model_version NOT IN ('most_frequent', 'stratified')
)
SELECT anio, 'best_auc' AS criterion, model_version, roc_auc AS value FROM w WHERE r_auc = 1
UNION ALL SELECT anio, 'best_recall', model_version, recall FROM w WHERE r_rec = 1
UNION ALL SELECT anio, 'best_goals', model_version, CAST(goals_met AS DOUBLE) FROM w WHERE r_goal = 1
