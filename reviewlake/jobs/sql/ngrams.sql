SELECT review_id, CAST(n AS INTEGER) AS n, CAST(position AS INTEGER) AS position, term FROM gold_terms
