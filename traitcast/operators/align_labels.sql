WITH cells AS (
    SELECT row_id, acid, trait, raw FROM (SELECT row_id, acid, CAST(seed_protein AS VARCHAR) AS seed_protein,
                                  CAST(oil_content AS VARCHAR) AS oil_content, CAST(plant_height AS VARCHAR) AS plant_height,
                                  CAST(seed_weight AS VARCHAR) AS seed_weight, CAST(yield_deviation AS VARCHAR) AS yield_deviation,
                                  CAST(flower_color AS VARCHAR) AS flower_color, CAST(pubescence AS VARCHAR) AS pubescence,
                                  CAST(cyst_resistance AS VARCHAR) AS cyst_resistance,
                                  CAST(maturity_group AS VARCHAR) AS maturity_group
                           FROM phenotype_rows) src
    UNPIVOT INCLUDE NULLS (raw FOR trait IN (seed_protein, oil_content, plant_height, seed_weight, yield_deviation,
                                          flower_color, pubescence, cyst_resistance, maturity_group))
),
parsed AS (
    SELECT c.row_id, c.acid, c.trait, t.kind, c.raw, regexp_replace(c.raw, '^\s+|\s+$', '', 'g') AS tr
    FROM cells c JOIN trait_config t ON c.trait = t.trait
),
flagged AS (
    SELECT *, raw IS NULL OR tr IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-nan', 'null', 'NULL', 'None', '#N/A') AS miss,
           coalesce(regexp_full_match(tr, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false) AS num
    FROM parsed
),
vals AS (
    SELECT row_id, acid, trait, kind, raw,
           CASE WHEN kind = 'n' AND NOT miss AND num THEN CAST(tr AS DOUBLE) END AS value,
           CASE WHEN kind = 'p' AND NOT miss THEN raw END AS level,
           CASE WHEN miss THEN 'missing' WHEN kind = 'n' AND NOT num THEN 'invalid' ELSE 'ok' END AS status
    FROM flagged
),
levels AS (
    SELECT trait, CAST(row_number() OVER (PARTITION BY trait ORDER BY first_row, level) - 1 AS INTEGER) AS level_idx, level
    FROM (SELECT trait, level, min(row_id) AS first_row FROM vals WHERE kind = 'p' AND status = 'ok' GROUP BY trait, level)
),
ranges AS (
    SELECT t.trait, a.mn AS "min", a.mx AS "max", CAST(coalesce(a.nv, 0) AS BIGINT) AS n_values
    FROM trait_config t LEFT JOIN (SELECT trait, min(value) AS mn, max(value) AS mx, count(value) AS nv
                                   FROM vals WHERE kind = 'n' AND status = 'ok' GROUP BY trait) a ON t.trait = a.trait
    WHERE t.kind = 'n'
),
labels AS (
    SELECT v.row_id, v.acid, v.trait, v.kind,
           CASE WHEN v.status <> 'ok' THEN NULL
                WHEN v.kind = 'n' THEN CASE WHEN r."max" <> r."min" THEN (v.value - r."min") / (r."max" - r."min") END
                ELSE CAST(l.level_idx AS DOUBLE) END AS label
    FROM vals v LEFT JOIN ranges r ON v.trait = r.trait
                LEFT JOIN levels l ON v.trait = l.trait AND v.level = l.level
)
, samples AS (
    SELECT file_name, CAST(k - 9 AS INTEGER) AS sample_idx, hf[k] AS sample_id
    FROM (SELECT file_name, hf, unnest(range(10, len(hf) + 1)) AS k
          FROM (SELECT file_name, string_split(line, chr(9)) AS hf,
                       row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn
                FROM vcf_lines WHERE NOT starts_with(line, '##')) WHERE rn = 1)
),
labelled AS (SELECT trait, row_id, acid, kind, level FROM vals WHERE status = 'ok'),
aligned AS (
    SELECT l.trait, l.row_id, l.acid, s.file_name, s.sample_idx
    FROM labelled l JOIN samples s ON l.acid = s.sample_id
)
SELECT trait, row_id, acid, file_name, sample_idx FROM aligned
