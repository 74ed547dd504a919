-- Shared definitions of the review layers over the table of delivered lines
-- (raw_reviews), written for DuckDB.  Every reference query is evaluated as
-- WITH <these definitions> SELECT * FROM (<query>).
typed_reviews AS (
  SELECT
    nullif(marketplace, '') AS marketplace,
    nullif(customer_id, '') AS customer_id,
    nullif(review_id, '') AS review_id,
    nullif(product_id, '') AS product_id,
    nullif(product_parent, '') AS product_parent,
    nullif(product_title, '') AS product_title,
    nullif(product_category, '') AS product_category,
    CASE WHEN regexp_full_match(star_rating, '[+-]?[0-9]+') THEN try_cast(star_rating AS INTEGER) END AS star_rating,
    CASE WHEN regexp_full_match(helpful_votes, '[+-]?[0-9]+') THEN try_cast(helpful_votes AS INTEGER) END AS helpful_votes,
    CASE WHEN regexp_full_match(total_votes, '[+-]?[0-9]+') THEN try_cast(total_votes AS INTEGER) END AS total_votes,
    nullif(vine, '') AS vine,
    nullif(verified_purchase, '') AS verified_purchase,
    nullif(review_headline, '') AS review_headline,
    nullif(review_body, '') AS review_body,
    CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END AS review_date,
    file_name,
    star_rating AS rating_text,
    review_date AS date_text
  FROM raw_reviews
),
valid_reviews AS (
  SELECT
    marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
    CAST(star_rating AS FLOAT) AS star_rating, helpful_votes, total_votes,
    coalesce(vine = 'Y', false) AS vine,
    coalesce(verified_purchase = 'Y', false) AS verified_purchase,
    review_headline, review_body, review_date
  FROM typed_reviews
  WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
    AND star_rating IS NOT NULL AND review_date IS NOT NULL AND review_body IS NOT NULL
    AND star_rating BETWEEN 1 AND 5
),
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY total_votes DESC NULLS LAST, helpful_votes DESC NULLS LAST, review_date DESC NULLS LAST,
               marketplace DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
               product_parent DESC NULLS LAST, product_title DESC NULLS LAST, product_category DESC NULLS LAST,
               star_rating DESC NULLS LAST, vine DESC NULLS LAST, verified_purchase DESC NULLS LAST,
               review_headline DESC NULLS LAST, review_body DESC NULLS LAST) AS rn
    FROM valid_reviews)
  WHERE rn = 1
),
gold AS (
  SELECT
    review_id, product_id, customer_id,
    translate(
      regexp_replace(lower(regexp_replace(review_body, '[ \t\n\x0B\f\r]+', ' ', 'g')), '<[^>]+>', '', 'g'),
      '“”«»„‟', '""""""') AS clean_text,
    CASE WHEN r IN (1, 2) THEN 'negative' WHEN r = 3 THEN 'neutral' WHEN r IN (4, 5) THEN 'positive'
         ELSE 'neutral' END AS sentiment_label,
    r AS star_rating, review_date, helpful_votes, total_votes, verified_purchase
  FROM (SELECT *, CAST(trunc(star_rating) AS INTEGER) AS r FROM silver
        WHERE review_body IS NOT NULL AND length(trim(review_body, ' ')) > 5 AND star_rating IS NOT NULL)
  WHERE r BETWEEN 1 AND 5
)
,
gold_tokens AS (
  SELECT review_id, sentiment_label, regexp_extract_all(lower(clean_text), '[\p{L}\p{N}_]{2,}') AS toks FROM gold
),
gold_terms AS (
  SELECT review_id, 1 AS n, i - 1 AS position, toks[i] AS term FROM gold_tokens, range(1, len(toks) + 1) r(i)
  UNION ALL
  SELECT review_id, 2 AS n, i - 1 AS position, toks[i] || ' ' || toks[i + 1] AS term
  FROM gold_tokens, range(1, len(toks)) r(i)
),
gold_doc_terms AS (
  SELECT review_id, term, count(*) AS count FROM gold_terms GROUP BY review_id, term
),
gold_vocabulary AS (
  SELECT term, sum(count) AS total_count, count(*) AS document_count,
         ln((1 + (SELECT count(*) FROM gold)) / (1 + count(*))) + 1 AS idf
  FROM gold_doc_terms GROUP BY term
  ORDER BY total_count DESC, term ASC LIMIT 50000
),
gold_tfidf AS (
  SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
  FROM (SELECT d.review_id, d.term, d.count * v.idf AS raw FROM gold_doc_terms d JOIN gold_vocabulary v USING (term))
),
naive_bayes AS (
  SELECT a.alpha, g.sentiment_label, g.term,
         ln((coalesce(s.s_kj, 0) + a.alpha) / (sum(coalesce(s.s_kj, 0)) OVER (PARTITION BY a.alpha, g.sentiment_label)
            + a.alpha * (SELECT count(*) FROM gold_vocabulary))) AS log_likelihood,
         p.log_prior
  FROM (SELECT v.term, l.sentiment_label FROM gold_vocabulary v, (SELECT DISTINCT sentiment_label FROM gold) l) g
  LEFT JOIN (SELECT t.term, gd.sentiment_label, sum(t.weight) AS s_kj
             FROM gold_tfidf t JOIN gold gd USING (review_id) GROUP BY ALL) s USING (term, sentiment_label)
  JOIN (SELECT sentiment_label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM gold GROUP BY ALL) p
    USING (sentiment_label)
  CROSS JOIN (SELECT DISTINCT param_value AS alpha FROM model_variants WHERE family = 'naive_bayes') a
),
naive_bayes_scores AS (
  SELECT alpha, review_id, sentiment_label,
         CASE WHEN neg >= neu AND neg >= pos THEN 'negative' WHEN neu >= pos THEN 'neutral' ELSE 'positive' END AS prediction
  FROM (
    SELECT a.alpha, gd.review_id, gd.sentiment_label,
      coalesce((SELECT max(log_prior) FROM naive_bayes nb WHERE nb.alpha = a.alpha AND nb.sentiment_label = 'negative'), '-inf'::DOUBLE)
        + coalesce(sum(t.weight * nb.log_likelihood) FILTER (WHERE nb.sentiment_label = 'negative'), 0) AS neg,
      coalesce((SELECT max(log_prior) FROM naive_bayes nb WHERE nb.alpha = a.alpha AND nb.sentiment_label = 'neutral'), '-inf'::DOUBLE)
        + coalesce(sum(t.weight * nb.log_likelihood) FILTER (WHERE nb.sentiment_label = 'neutral'), 0) AS neu,
      coalesce((SELECT max(log_prior) FROM naive_bayes nb WHERE nb.alpha = a.alpha AND nb.sentiment_label = 'positive'), '-inf'::DOUBLE)
        + coalesce(sum(t.weight * nb.log_likelihood) FILTER (WHERE nb.sentiment_label = 'positive'), 0) AS pos
    FROM gold gd
    CROSS JOIN (SELECT DISTINCT param_value AS alpha FROM model_variants WHERE family = 'naive_bayes') a
    LEFT JOIN gold_tfidf t ON t.review_id = gd.review_id
    LEFT JOIN naive_bayes nb ON nb.alpha = a.alpha AND nb.term = t.term
    GROUP BY a.alpha, gd.review_id, gd.sentiment_label)
)
,
deliveries AS (
  SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
         CAST(star_rating AS FLOAT) AS star_rating, helpful_votes, total_votes,
         coalesce(vine = 'Y', false) AS vine, coalesce(verified_purchase = 'Y', false) AS verified_purchase,
         review_headline, review_body, review_date, file_name, arrived_at
  FROM typed_reviews LEFT JOIN landing_files USING (file_name)
  WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
    AND star_rating IS NOT NULL AND review_date IS NOT NULL AND review_body IS NOT NULL
    AND star_rating BETWEEN 1 AND 5
),
merged_silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, total_votes DESC NULLS LAST, marketplace DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, product_parent DESC NULLS LAST, product_title DESC NULLS LAST,
             product_category DESC NULLS LAST, star_rating DESC NULLS LAST, helpful_votes DESC NULLS LAST, vine DESC NULLS LAST,
             verified_purchase DESC NULLS LAST, review_headline DESC NULLS LAST, review_body DESC NULLS LAST, review_date DESC NULLS LAST) AS rn
    FROM deliveries)
  WHERE rn = 1
),
gold_before AS (
  SELECT review_id, product_id, customer_id,
         translate(regexp_replace(lower(regexp_replace(review_body, '[ \t\n\x0B\f\r]+', ' ', 'g')), '<[^>]+>', '', 'g'),
                   '“”«»„‟', '""""""') AS clean_text,
         CASE WHEN star_rating <= 2 THEN 'negative' WHEN star_rating = 3 THEN 'neutral' ELSE 'positive' END AS sentiment_label,
         CAST(star_rating AS INTEGER) AS star_rating, review_date, helpful_votes, total_votes, verified_purchase
  FROM (SELECT *, row_number() OVER (
          PARTITION BY review_id
          ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, total_votes DESC NULLS LAST, marketplace DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, product_parent DESC NULLS LAST, product_title DESC NULLS LAST,
             product_category DESC NULLS LAST, star_rating DESC NULLS LAST, helpful_votes DESC NULLS LAST, vine DESC NULLS LAST,
             verified_purchase DESC NULLS LAST, review_headline DESC NULLS LAST, review_body DESC NULLS LAST, review_date DESC NULLS LAST) AS rn
        FROM deliveries WHERE coalesce(arrived_at < TIMESTAMP '2015-06-01 00:00:00', true))
  WHERE rn = 1 AND length(trim(review_body, ' ')) > 5
),
gold_after AS (
  SELECT review_id, product_id, customer_id,
         translate(regexp_replace(lower(regexp_replace(review_body, '[ \t\n\x0B\f\r]+', ' ', 'g')), '<[^>]+>', '', 'g'),
                   '“”«»„‟', '""""""') AS clean_text,
         CASE WHEN star_rating <= 2 THEN 'negative' WHEN star_rating = 3 THEN 'neutral' ELSE 'positive' END AS sentiment_label,
         CAST(star_rating AS INTEGER) AS star_rating, review_date, helpful_votes, total_votes, verified_purchase
  FROM merged_silver WHERE length(trim(review_body, ' ')) > 5
)
