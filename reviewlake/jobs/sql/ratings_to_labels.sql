SELECT review_id, star_rating,
       CASE WHEN star_rating IN (1, 2) THEN 'negative' WHEN star_rating = 3 THEN 'neutral'
            WHEN star_rating IN (4, 5) THEN 'positive' ELSE 'neutral' END AS sentiment_label
FROM typed_reviews
