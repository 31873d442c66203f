SELECT CASE WHEN count(*) = 0 THEN 0.0
            ELSE sign(avg(retention_rate)) * floor(abs(avg(retention_rate)) * 10 + 0.5) / 10 END AS month12_retention
FROM mart_cohort_analysis WHERE period_number = 12
