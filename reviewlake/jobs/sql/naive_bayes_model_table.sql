SELECT alpha, sentiment_label, term, log_likelihood, log_prior FROM naive_bayes
