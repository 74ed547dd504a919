SELECT review_id, CAST(star_rating AS FLOAT) AS star_rating, helpful_votes, total_votes,
       CAST(trunc(CAST(star_rating AS FLOAT)) AS INTEGER) AS gold_star_rating
FROM typed_reviews
