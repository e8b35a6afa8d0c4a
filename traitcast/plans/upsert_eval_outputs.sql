SELECT output_id, run_name, trait, epoch, phase, batch_no, acid, label, scores, logged_at
FROM (SELECT *, row_number() OVER (PARTITION BY output_id ORDER BY logged_at) AS rn FROM eval_outputs) WHERE rn = 1
