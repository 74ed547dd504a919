WITH scored AS (
  SELECT *, CASE sentiment_label WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 ELSE 1 END AS score,
         row_number() OVER (PARTITION BY product_id ORDER BY review_date DESC, review_id ASC) AS pos
  FROM gold)
SELECT product_id,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE sentiment_label = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE sentiment_label = 'neutral') AS BIGINT) AS neutral,
       CAST(count(*) FILTER (WHERE sentiment_label = 'positive') AS BIGINT) AS positive,
       avg(star_rating) AS avg_rating,
       min(review_date) AS first_review_date,
       max(review_date) AS last_review_date,
       avg(score) FILTER (WHERE pos <= 6) AS recent_sentiment
FROM scored GROUP BY product_id
