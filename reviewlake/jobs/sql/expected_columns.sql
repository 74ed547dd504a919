SELECT position, column_name, true AS present FROM (VALUES
  (1, 'marketplace'), (2, 'customer_id'), (3, 'review_id'), (4, 'product_id'), (5, 'product_parent'),
  (6, 'product_title'), (7, 'product_category'), (8, 'star_rating'), (9, 'helpful_votes'), (10, 'total_votes'),
  (11, 'vine'), (12, 'verified_purchase'), (13, 'review_headline'), (14, 'review_body'), (15, 'review_date'),
  (16, 'ingestion_timestamp'), (17, 'source_file')
) AS t(position, column_name)
