WITH runs AS (
  SELECT run_id,
         lower(trim(arg_max(run_name, (logged_at, experiment, run_name)), ' ')) AS variant_name,
         arg_max(value_text, (logged_at, value_text)) FILTER (WHERE kind = 'tag' AND key = 'status' AND value_text IS NOT NULL) AS status,
         arg_max(value_num, (logged_at, value_num)) FILTER (WHERE key = 'precision' AND value_num IS NOT NULL) AS precision,
         arg_max(value_num, (logged_at, value_num)) FILTER (WHERE key = 'recall' AND value_num IS NOT NULL) AS recall,
         arg_max(value_num, (logged_at, value_num)) FILTER (WHERE key = 'f1_score' AND value_num IS NOT NULL) AS f1_score,
         arg_max(value_text, (logged_at, value_text)) FILTER (WHERE kind = 'tag' AND key = 'model_path' AND value_text IS NOT NULL) AS model_path
  FROM experiment_runs GROUP BY run_id),
best AS (
  SELECT r.*, v.family,
         row_number() OVER (PARTITION BY r.variant_name ORDER BY r.f1_score DESC, r.run_id DESC) AS rn
  FROM runs r JOIN model_variants v USING (variant_name)
  WHERE r.status = 'FINISHED' AND r.f1_score IS NOT NULL)
SELECT variant_name, family, run_id AS best_run_id, f1_score, precision, recall, model_path,
       f1_score = max(f1_score) OVER () AS is_best
FROM best WHERE rn = 1
