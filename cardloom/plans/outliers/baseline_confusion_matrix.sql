-- uses: baseline_threshold_metrics
SELECT unnest(['Normal', 'Normal', 'Outlier', 'Outlier']) AS actual,
       unnest(['Normal', 'Outlier', 'Normal', 'Outlier']) AS predicted,
       unnest([tn, fp, fn, tp]) AS cards
FROM baseline_threshold_metrics
WHERE threshold_percent = 80
