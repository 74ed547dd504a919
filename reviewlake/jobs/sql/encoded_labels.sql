SELECT review_id, sentiment_label,
       CAST(CASE sentiment_label WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 ELSE 2 END AS INTEGER) AS label_index
FROM gold
