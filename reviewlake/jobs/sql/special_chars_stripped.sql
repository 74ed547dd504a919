SELECT review_id, regexp_replace(clean_text, '[^\p{L}\p{Nd} ]', '', 'g') AS text
FROM (SELECT review_id,
             translate(regexp_replace(lower(regexp_replace(review_body, '[ \t\n\x0B\f\r]+', ' ', 'g')), '<[^>]+>', '', 'g'),
                       '“”«»„‟', '""""""') AS clean_text
      FROM typed_reviews)
