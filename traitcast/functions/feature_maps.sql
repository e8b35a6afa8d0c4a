WITH hdr AS (
    SELECT file_name, line_no AS header_no, string_split(line, chr(9)) AS hf
    FROM (SELECT file_name, line_no, line,
                 row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn
          FROM vcf_lines WHERE NOT starts_with(line, '##'))
    WHERE rn = 1
),
body AS (
    SELECT l.file_name, l.line_no, string_split(l.line, chr(9)) AS f, len(h.hf) AS expected, h.hf
    FROM vcf_lines l JOIN hdr h ON l.file_name = h.file_name
    WHERE l.line_no > h.header_no
),
valid AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS variant_ord
    FROM body WHERE len(f) = expected
),
samples AS (
    SELECT file_name, CAST(k - 9 AS INTEGER) AS sample_idx, hf[k] AS sample_id
    FROM (SELECT file_name, hf, unnest(range(10, len(hf) + 1)) AS k FROM hdr)
),
coded AS (
    SELECT file_name, variant_ord, variant_id, CAST(k - 9 AS INTEGER) AS sample_idx, hf[k] AS sample_id, f[k] AS gt,
           CAST(CASE WHEN substr(f[k], 1, 3) IN ('1/1', '1|1') THEN 1
                     WHEN substr(f[k], 1, 3) IN ('0/1', '0|1') THEN 2 ELSE 3 END AS TINYINT) AS code
    FROM (SELECT file_name, variant_ord, f[1] || '_' || f[2] AS variant_id, f, hf,
                 unnest(range(10, expected + 1)) AS k FROM valid)
),
genotypes AS (
    SELECT s.file_name, s.sample_idx, s.sample_id, CAST(coalesce(len(g.codes), 0) AS INTEGER) AS n_variants,
           coalesce(g.codes, CAST([] AS TINYINT[])) AS codes
    FROM samples s LEFT JOIN (SELECT file_name, sample_idx, list(code ORDER BY variant_ord) AS codes
                              FROM coded GROUP BY file_name, sample_idx) g
      ON s.file_name = g.file_name AND s.sample_idx = g.sample_idx
)
SELECT file_name, sample_id,
       list_concat(list_transform(range(42436), lambda j: CAST(codes[(j % n_variants) + 1] <> 3 AS FLOAT)),
                   list_transform(range(42436), lambda j: CAST(codes[(j % n_variants) + 1] <> 2 AS FLOAT)),
                   list_transform(range(42436), lambda j: CAST(codes[(j % n_variants) + 1] <> 1 AS FLOAT))) AS features
FROM genotypes WHERE n_variants > 0
