WITH o AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY output_id ORDER BY logged_at) AS rn
                                FROM eval_outputs) WHERE rn = 1
), active AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trait ORDER BY version DESC, model_id DESC) AS rn
                   FROM trait_models) WHERE rn = 1
)
SELECT o.output_id, o.trait,
       CASE WHEN NOT isnan(o.scores[1]) THEN CAST(o.scores[1] AS DOUBLE) * (a.range_max - a.range_min) + a.range_min END AS value,
       o.label * (a.range_max - a.range_min) + a.range_min AS truth
FROM o JOIN active a ON o.trait = a.trait WHERE a.range_min IS NOT NULL
