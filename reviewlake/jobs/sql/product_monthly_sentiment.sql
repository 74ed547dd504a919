SELECT product_id, CAST(date_trunc('month', review_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS reviews,
       avg(star_rating) AS avg_rating,
       avg(CASE sentiment_label WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 ELSE 1 END) AS avg_sentiment
FROM gold GROUP BY ALL
