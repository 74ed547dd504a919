-- Each product's terms with the highest standardised log odds ratio of negative against other reviews.
WITH sizes AS (
  SELECT product_id, count(*) FILTER (WHERE sentiment_label = 'negative') AS n, count(*) FILTER (WHERE sentiment_label <> 'negative') AS m
  FROM gold_after GROUP BY product_id
),
tokens AS (
  SELECT product_id, review_id, sentiment_label = 'negative' AS negative, regexp_extract_all(lower(clean_text), '[\p{L}\p{N}_]{2,}') AS toks
  FROM gold_after
),
counted AS (
  SELECT product_id, term, count(*) FILTER (WHERE negative) AS a, count(*) FILTER (WHERE NOT negative) AS b
  FROM (SELECT product_id, review_id, negative, unnest(toks) AS term FROM tokens
        UNION SELECT product_id, review_id, negative, toks[i] || ' ' || toks[i + 1] FROM tokens, range(1, len(toks)) r(i))
  GROUP BY product_id, term HAVING count(*) FILTER (WHERE negative) >= 2
),
scored AS (
  SELECT product_id, term, a, b,
         round((ln((a + 0.5) / (n - a + 0.5)) - ln((b + 0.5) / (m - b + 0.5)))
               / sqrt(1 / (a + 0.5) + 1 / (n - a + 0.5) + 1 / (b + 0.5) + 1 / (m - b + 0.5)), 6) AS score
  FROM counted JOIN sizes USING (product_id)
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, term, a AS negative_rows, b AS other_rows, score
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, term) AS rank FROM scored)
WHERE rank <= 10
