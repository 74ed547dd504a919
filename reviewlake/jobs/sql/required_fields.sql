SELECT position, field, true AS present FROM (VALUES
  (1, 'review_id'), (2, 'product_id'), (3, 'customer_id'), (4, 'star_rating'), (5, 'review_date'), (6, 'review_body')
) AS t(position, field)
