SELECT avg(length(clean_text)) AS avg_review_length FROM gold
