SELECT alpha, sentiment_label, prediction, CAST(count(*) AS BIGINT) AS rows
FROM naive_bayes_scores GROUP BY ALL
