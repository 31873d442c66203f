SELECT DISTINCT * FROM score_log WHERE fraud_score IS NOT NULL
