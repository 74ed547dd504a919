SELECT review_id, coalesce(vine = 'Y', false) AS vine, coalesce(verified_purchase = 'Y', false) AS verified_purchase
FROM typed_reviews
