WITH runs AS (
  SELECT run_id,
         lower(trim(arg_max(run_name, (logged_at, experiment, run_name)), ' ')) AS variant_name,
         arg_max(value_text, (logged_at, value_text)) FILTER (WHERE kind = 'tag' AND key = 'status' AND value_text IS NOT NULL) AS status,
         arg_max(value_num, (logged_at, value_num)) FILTER (WHERE key = 'f1_score' AND value_num IS NOT NULL) AS f1_score
  FROM experiment_runs GROUP BY run_id)
SELECT v.variant_name, v.family,
       CAST(count(r.run_id) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE r.status = 'FINISHED') AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE r.status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE r.status = 'FINISHED' AND r.f1_score IS NOT NULL) AS BIGINT) AS scored,
       avg(r.f1_score) FILTER (WHERE r.status = 'FINISHED' AND r.f1_score IS NOT NULL) AS mean_f1,
       max(r.f1_score) FILTER (WHERE r.status = 'FINISHED' AND r.f1_score IS NOT NULL) AS max_f1
FROM model_variants v LEFT JOIN runs r USING (variant_name)
GROUP BY v.variant_name, v.family
