SELECT review_id, translate(review_body, '“”«»„‟', '""""""') AS text FROM typed_reviews
