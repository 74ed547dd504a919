SELECT * FROM (VALUES
  (1, 'marketplace', (SELECT count(*) FILTER (WHERE marketplace IS NULL) FROM typed_reviews)),
  (2, 'customer_id', (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM typed_reviews)),
  (3, 'review_id', (SELECT count(*) FILTER (WHERE review_id IS NULL) FROM typed_reviews)),
  (4, 'product_id', (SELECT count(*) FILTER (WHERE product_id IS NULL) FROM typed_reviews)),
  (5, 'product_parent', (SELECT count(*) FILTER (WHERE product_parent IS NULL) FROM typed_reviews)),
  (6, 'product_title', (SELECT count(*) FILTER (WHERE product_title IS NULL) FROM typed_reviews)),
  (7, 'product_category', (SELECT count(*) FILTER (WHERE product_category IS NULL) FROM typed_reviews)),
  (8, 'star_rating', (SELECT count(*) FILTER (WHERE star_rating IS NULL) FROM typed_reviews)),
  (9, 'helpful_votes', (SELECT count(*) FILTER (WHERE helpful_votes IS NULL) FROM typed_reviews)),
  (10, 'total_votes', (SELECT count(*) FILTER (WHERE total_votes IS NULL) FROM typed_reviews)),
  (11, 'vine', (SELECT count(*) FILTER (WHERE vine IS NULL) FROM typed_reviews)),
  (12, 'verified_purchase', (SELECT count(*) FILTER (WHERE verified_purchase IS NULL) FROM typed_reviews)),
  (13, 'review_headline', (SELECT count(*) FILTER (WHERE review_headline IS NULL) FROM typed_reviews)),
  (14, 'review_body', (SELECT count(*) FILTER (WHERE review_body IS NULL) FROM typed_reviews)),
  (15, 'review_date', (SELECT count(*) FILTER (WHERE review_date IS NULL) FROM typed_reviews)),
  (16, 'ingestion_timestamp', 0),
  (17, 'source_file', 0)
) AS t(position, column_name, nulls)
