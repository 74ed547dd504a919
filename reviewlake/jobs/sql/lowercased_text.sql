SELECT review_id, lower(review_body) AS text FROM typed_reviews
