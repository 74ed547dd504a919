-- Sentiment at every level of marketplace, category and year.
SELECT concat_ws(',', CASE WHEN grouping(marketplace) = 0 THEN 'marketplace' END,
                 CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(review_year) = 0 THEN 'review_year' END) AS grouped_by,
       marketplace, product_category, review_year, count(*) AS reviews,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
       avg(CASE sentiment_label WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 ELSE 1 END) AS avg_sentiment,
       count(DISTINCT customer_id) AS customers
FROM (
  SELECT g.customer_id, g.sentiment_label, CAST(year(g.review_date) AS INTEGER) AS review_year,
         nullif(upper(regexp_replace(s.marketplace, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS marketplace,
         nullif(lower(regexp_replace(s.product_category, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')), '') AS product_category
  FROM gold_after g JOIN merged_silver s USING (review_id))
GROUP BY CUBE (marketplace, product_category, review_year)
HAVING count(*) > 0
