-- Gold reviews that were added, removed or changed since 2015-06-01.
SELECT review_id, change, CASE WHEN change = 'changed' THEN changed_columns ELSE [] END AS changed_columns,
       product_id, customer_id, clean_text, sentiment_label, star_rating, review_date, helpful_votes, total_votes, verified_purchase
FROM (
  SELECT coalesce(a.review_id, b.review_id) AS review_id,
         CASE WHEN b.review_id IS NULL THEN 'added' WHEN a.review_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
         list_filter([
           CASE WHEN b.product_id IS DISTINCT FROM a.product_id THEN 'product_id' END,
           CASE WHEN b.customer_id IS DISTINCT FROM a.customer_id THEN 'customer_id' END,
           CASE WHEN b.clean_text IS DISTINCT FROM a.clean_text THEN 'clean_text' END,
           CASE WHEN b.sentiment_label IS DISTINCT FROM a.sentiment_label THEN 'sentiment_label' END,
           CASE WHEN b.star_rating IS DISTINCT FROM a.star_rating THEN 'star_rating' END,
           CASE WHEN b.review_date IS DISTINCT FROM a.review_date THEN 'review_date' END,
           CASE WHEN b.helpful_votes IS DISTINCT FROM a.helpful_votes THEN 'helpful_votes' END,
           CASE WHEN b.total_votes IS DISTINCT FROM a.total_votes THEN 'total_votes' END,
           CASE WHEN b.verified_purchase IS DISTINCT FROM a.verified_purchase THEN 'verified_purchase' END], lambda x: x IS NOT NULL) AS changed_columns,
         a.product_id, a.customer_id, a.clean_text, a.sentiment_label, a.star_rating, a.review_date, a.helpful_votes, a.total_votes, a.verified_purchase
  FROM gold_before b FULL JOIN gold_after a ON a.review_id = b.review_id)
WHERE change <> 'changed' OR len(changed_columns) > 0
