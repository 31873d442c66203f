SELECT transaction_id, "timestamp",
    CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
    CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
    CASE WHEN isodow("timestamp") - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour("timestamp") >= 22 OR hour("timestamp") <= 5 THEN 1 ELSE 0 END AS is_night,
    CASE WHEN merchant_country = user_home_country THEN 0 ELSE 1 END AS is_cross_border,
    CASE WHEN merchant_country IN ('NG', 'RU', 'OTHER') THEN 1 ELSE 0 END AS is_high_risk_country
FROM card_txns
