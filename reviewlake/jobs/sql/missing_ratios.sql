SELECT * FROM (VALUES
  (1, 'review_id', (SELECT count(*) FILTER (WHERE review_id IS NULL) / nullif(count(*), 0) FROM gold)),
  (2, 'product_id', (SELECT count(*) FILTER (WHERE product_id IS NULL) / nullif(count(*), 0) FROM gold)),
  (3, 'customer_id', (SELECT count(*) FILTER (WHERE customer_id IS NULL) / nullif(count(*), 0) FROM gold)),
  (4, 'clean_text', (SELECT count(*) FILTER (WHERE clean_text IS NULL) / nullif(count(*), 0) FROM gold)),
  (5, 'sentiment_label', (SELECT count(*) FILTER (WHERE sentiment_label IS NULL) / nullif(count(*), 0) FROM gold)),
  (6, 'star_rating', (SELECT count(*) FILTER (WHERE star_rating IS NULL) / nullif(count(*), 0) FROM gold)),
  (7, 'review_date', (SELECT count(*) FILTER (WHERE review_date IS NULL) / nullif(count(*), 0) FROM gold)),
  (8, 'helpful_votes', (SELECT count(*) FILTER (WHERE helpful_votes IS NULL) / nullif(count(*), 0) FROM gold)),
  (9, 'total_votes', (SELECT count(*) FILTER (WHERE total_votes IS NULL) / nullif(count(*), 0) FROM gold)),
  (10, 'verified_purchase', (SELECT count(*) FILTER (WHERE verified_purchase IS NULL) / nullif(count(*), 0) FROM gold))
) AS t(position, column_name, missing_ratio)
