SELECT review_id, term, weight FROM gold_tfidf
