WITH labels AS (
  SELECT alpha, sentiment_label AS label FROM naive_bayes_scores
  UNION SELECT alpha, prediction FROM naive_bayes_scores),
per_label AS (
  SELECT l.alpha, l.label,
         (SELECT count(*) FROM naive_bayes_scores s WHERE s.alpha = l.alpha AND s.sentiment_label = l.label AND s.prediction = l.label) AS tp,
         (SELECT count(*) FROM naive_bayes_scores s WHERE s.alpha = l.alpha AND s.prediction = l.label) AS predicted,
         (SELECT count(*) FROM naive_bayes_scores s WHERE s.alpha = l.alpha AND s.sentiment_label = l.label) AS actual
  FROM labels l)
SELECT alpha,
       avg(CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END) AS precision,
       avg(CASE WHEN actual > 0 THEN tp / actual ELSE 0 END) AS recall,
       avg(2 * tp / (predicted + actual)) AS f1_score
FROM per_label GROUP BY alpha
