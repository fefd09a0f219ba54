-- Categories under 1% of a year's rows, per categorical predictor.
WITH rates AS ({{category_rates}})
SELECT anio_proceso, "column", value, count, share FROM rates WHERE rare
