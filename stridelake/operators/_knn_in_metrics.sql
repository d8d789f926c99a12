-- uses: _metrics
-- Imputation input: the activities with run metrics.
knn_in AS (SELECT * FROM metrics)
