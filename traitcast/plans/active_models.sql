WITH x AS (SELECT 1), active AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trait ORDER BY version DESC, model_id DESC) AS rn
                   FROM trait_models) WHERE rn = 1
)
SELECT trait, model_id, kind, version, map_height, map_width, n_outputs,
       CAST(CASE WHEN levels IS NOT NULL THEN len(levels) END AS INTEGER) AS n_levels, range_min, range_max
FROM active
