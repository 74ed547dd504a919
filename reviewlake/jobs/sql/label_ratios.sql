SELECT sentiment_label, CAST(count(*) AS BIGINT) AS reviews, count(*) / sum(count(*)) OVER () AS ratio
FROM gold GROUP BY sentiment_label
