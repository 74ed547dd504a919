SELECT CASE WHEN sum(n) > 0 THEN 1 - max(abs(n - total / k)) / max(total) END AS balance_score
FROM (SELECT count(*) AS n, sum(count(*)) OVER () AS total, count(*) OVER () AS k FROM gold GROUP BY sentiment_label)
