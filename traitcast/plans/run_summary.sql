WITH o AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY output_id ORDER BY logged_at) AS rn
                                FROM eval_outputs) WHERE rn = 1
),
raw AS (SELECT run_name, trait, count(*) AS n_raw, min(logged_at) AS first_logged, max(logged_at) AS last_logged
        FROM eval_outputs GROUP BY run_name, trait)
SELECT o.run_name, o.trait, CAST(count(DISTINCT o.epoch) AS INTEGER) AS n_epochs,
       count(DISTINCT CASE WHEN o.phase = 'train' THEN o.acid END) AS n_train,
       count(DISTINCT CASE WHEN o.phase = 'test' THEN o.acid END) AS n_test,
       count(*) AS n_outputs, any_value(raw.n_raw) - count(*) AS n_repeats,
       CAST(sum(CASE WHEN o.label IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_labels,
       any_value(raw.first_logged) AS first_logged, any_value(raw.last_logged) AS last_logged
FROM o JOIN raw ON o.run_name = raw.run_name AND o.trait = raw.trait
GROUP BY o.run_name, o.trait
