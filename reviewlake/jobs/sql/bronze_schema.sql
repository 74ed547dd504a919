SELECT * FROM (VALUES
  (1, 'marketplace', 'string', true), (2, 'customer_id', 'string', true), (3, 'review_id', 'string', true),
  (4, 'product_id', 'string', true), (5, 'product_parent', 'string', true), (6, 'product_title', 'string', true),
  (7, 'product_category', 'string', true), (8, 'star_rating', 'int', true), (9, 'helpful_votes', 'int', true),
  (10, 'total_votes', 'int', true), (11, 'vine', 'string', true), (12, 'verified_purchase', 'string', true),
  (13, 'review_headline', 'string', true), (14, 'review_body', 'string', true), (15, 'review_date', 'date', true),
  (16, 'ingestion_timestamp', 'timestamp', true), (17, 'source_file', 'string', true)
) AS t(position, name, data_type, nullable)
