WITH flat AS (
    SELECT check_id, unnest(results, recursive := true) FROM drift_checks
),
flagged AS (SELECT *, coalesce(score >= 0.1 AND NOT isnan(score), false) AS drifted FROM flat),
verdict AS (SELECT check_id, count(*) AS n, count(*) FILTER (WHERE drifted) / count(*) AS share FROM flagged GROUP BY 1)
SELECT c.check_id, c.checked_at, coalesce(v.share, 0) >= 0.5 AS drift_detected, coalesce(v.share, 0)::DOUBLE AS drift_share,
    c.n_reference, c.n_current, coalesce(v.n, 0)::INTEGER AS columns_checked, f."column", f.method, f.score, f.drifted
FROM drift_checks c LEFT JOIN verdict v USING (check_id) LEFT JOIN flagged f USING (check_id)
