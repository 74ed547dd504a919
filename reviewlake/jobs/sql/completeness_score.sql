SELECT 1 - (
  count(*) FILTER (WHERE review_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL)
  + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE clean_text IS NULL)
  + count(*) FILTER (WHERE sentiment_label IS NULL) + count(*) FILTER (WHERE star_rating IS NULL)
  + count(*) FILTER (WHERE review_date IS NULL) + count(*) FILTER (WHERE helpful_votes IS NULL)
  + count(*) FILTER (WHERE total_votes IS NULL) + count(*) FILTER (WHERE verified_purchase IS NULL)
) / nullif(count(*), 0) / 10.0 AS completeness_score
FROM gold
