WITH b AS (
    SELECT customer_id, coalesce(days_since_last_event, 999) AS rec, coalesce(total_transactions, 0) AS freq,
           coalesce(ltv, 0.0) AS mon
    FROM int_customer_metrics
),
r AS (
    SELECT customer_id,
        row_number() OVER (ORDER BY rec DESC, customer_id) AS rr,
        row_number() OVER (ORDER BY freq ASC, customer_id) AS fr,
        row_number() OVER (ORDER BY mon ASC, customer_id) AS mr,
        count(*) OVER () AS n
    FROM b
),
s AS (
    SELECT customer_id,
        CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil((rr - 1) * 5.0 / (n - 1))) END AS INTEGER) AS r_score,
        CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil((fr - 1) * 5.0 / (n - 1))) END AS INTEGER) AS f_score,
        CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil((mr - 1) * 5.0 / (n - 1))) END AS INTEGER) AS m_score
    FROM r
),
t AS (
    SELECT *,
        sign((r_score + f_score + m_score) / 3.0) * floor(abs((r_score + f_score + m_score) / 3.0) * 100 + 0.5) / 100 AS rfm_score,
        CASE WHEN r_score >= 4 THEN 'High' WHEN r_score = 3 THEN 'Mid' ELSE 'Low' END AS r_tier,
        CASE WHEN f_score >= 4 THEN 'High' WHEN f_score = 3 THEN 'Mid' ELSE 'Low' END AS f_tier,
        CASE WHEN m_score >= 4 THEN 'High' WHEN m_score = 3 THEN 'Mid' ELSE 'Low' END AS m_tier
    FROM s
),
g AS (
    SELECT *,
        CASE left(r_tier, 1) || left(f_tier, 1) || left(m_tier, 1)
            WHEN 'HHH' THEN 'Champions'
            WHEN 'HHM' THEN 'Loyal Customers' WHEN 'HMH' THEN 'Loyal Customers'
            WHEN 'HMM' THEN 'Potential Loyalists'
            WHEN 'HLL' THEN 'New Customers'
            WHEN 'HLM' THEN 'Promising'
            WHEN 'MHH' THEN 'At Risk'
            WHEN 'MHM' THEN 'Needs Attention' WHEN 'MMH' THEN 'Needs Attention'
            WHEN 'LHH' THEN 'Can''t Lose Them' WHEN 'LMH' THEN 'Can''t Lose Them'
            WHEN 'LLH' THEN 'Hibernating' WHEN 'LLM' THEN 'Hibernating'
            WHEN 'LLL' THEN 'Lost'
            ELSE CASE WHEN rfm_score >= 4 THEN 'Champions' WHEN rfm_score >= 3 THEN 'Loyal Customers'
                      WHEN rfm_score >= 2 THEN 'Needs Attention' ELSE 'Lost' END
        END AS rfm_segment
    FROM t
)
SELECT customer_id, r_score, f_score, m_score, rfm_score, r_tier, f_tier, m_tier, rfm_segment,
    CAST(CASE rfm_segment
        WHEN 'Can''t Lose Them' THEN 1 WHEN 'At Risk' THEN 2 WHEN 'Champions' THEN 3 WHEN 'Loyal Customers' THEN 4
        WHEN 'Needs Attention' THEN 5 WHEN 'Promising' THEN 6 WHEN 'Potential Loyalists' THEN 7
        WHEN 'New Customers' THEN 8 WHEN 'Hibernating' THEN 9 WHEN 'Lost' THEN 10 END AS INTEGER) AS segment_priority
FROM g
