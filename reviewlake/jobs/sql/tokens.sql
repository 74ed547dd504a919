SELECT review_id, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token FROM gold_tokens, range(1, len(toks) + 1) r(i)
