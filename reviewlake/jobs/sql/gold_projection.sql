SELECT review_id, product_id, customer_id, star_rating, review_date, helpful_votes, total_votes, verified_purchase
FROM typed_reviews
