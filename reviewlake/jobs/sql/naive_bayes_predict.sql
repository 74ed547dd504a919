SELECT alpha, review_id, prediction FROM naive_bayes_scores
