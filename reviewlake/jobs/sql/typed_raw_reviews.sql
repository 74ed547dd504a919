-- Delivered lines typed through the raw schema.
SELECT * EXCLUDE (file_name, rating_text, date_text) FROM typed_reviews
