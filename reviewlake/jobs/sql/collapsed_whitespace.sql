SELECT review_id, regexp_replace(review_body, '[ \t\n\x0B\f\r]+', ' ', 'g') AS text FROM typed_reviews
