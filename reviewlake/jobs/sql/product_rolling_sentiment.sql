SELECT review_id, product_id, review_date, score AS sentiment_score,
       avg(score) OVER (PARTITION BY product_id ORDER BY review_date DESC, review_id ASC
                        ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS avg_sentiment_product
FROM (SELECT *, CAST(CASE sentiment_label WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 ELSE 1 END AS INTEGER) AS score
      FROM gold)
