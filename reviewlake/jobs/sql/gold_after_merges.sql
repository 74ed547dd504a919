SELECT
  review_id, product_id, customer_id,
  translate(regexp_replace(lower(regexp_replace(review_body, '[ \t\n\x0B\f\r]+', ' ', 'g')), '<[^>]+>', '', 'g'),
            '“”«»„‟', '""""""') AS clean_text,
  CASE WHEN r IN (1, 2) THEN 'negative' WHEN r = 3 THEN 'neutral' WHEN r IN (4, 5) THEN 'positive'
       ELSE 'neutral' END AS sentiment_label,
  r AS star_rating, review_date, helpful_votes, total_votes, verified_purchase
FROM (SELECT *, CAST(trunc(star_rating) AS INTEGER) AS r FROM merged_silver
      WHERE review_body IS NOT NULL AND length(trim(review_body, ' ')) > 5 AND star_rating IS NOT NULL)
WHERE r BETWEEN 1 AND 5
