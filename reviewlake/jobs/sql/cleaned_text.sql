SELECT review_id, clean_text, CAST(length(clean_text) AS INTEGER) AS n_chars,
       CAST(length(clean_text) - length(replace(clean_text, ' ', '')) + 1 AS INTEGER) AS n_words
FROM (SELECT review_id,
             translate(regexp_replace(lower(regexp_replace(review_body, '[ \t\n\x0B\f\r]+', ' ', 'g')), '<[^>]+>', '', 'g'),
                       '“”«»„‟', '""""""') AS clean_text
      FROM typed_reviews)
