WITH x AS (SELECT 1), active AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trait ORDER BY version DESC, model_id DESC) AS rn
                   FROM trait_models) WHERE rn = 1
)
SELECT t.trait, a.model_id IS NOT NULL AS known,
       CASE WHEN a.levels IS NOT NULL THEN 'p' WHEN a.range_min IS NOT NULL THEN 'n' END AS kind, a.model_id
FROM (SELECT DISTINCT trait FROM trait_config) t LEFT JOIN active a ON t.trait = a.trait
