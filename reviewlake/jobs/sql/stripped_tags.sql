SELECT review_id, regexp_replace(review_body, '<[^>]+>', '', 'g') AS text FROM typed_reviews
