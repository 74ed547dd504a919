SELECT sentiment_label, CAST(count(*) AS BIGINT) AS reviews,
       count(*) / sum(count(*)) OVER () AS ratio, avg(length(clean_text)) AS avg_chars
FROM gold GROUP BY sentiment_label
