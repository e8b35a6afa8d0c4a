WITH nl AS (SELECT file_name, count(*) AS n FROM training_logs GROUP BY file_name),
rk AS (
    SELECT l.file_name, l.line_no, l.line, nl.n,
           row_number() OVER (PARTITION BY l.file_name ORDER BY l.line_no) AS k
    FROM training_logs l JOIN nl ON l.file_name = nl.file_name
),
body AS (SELECT file_name, line_no, line FROM rk WHERE k > 16 AND k <= n - 2 AND strpos(line, ' | ') > 0),
tok AS (
    SELECT DISTINCT file_name, line_no, rest, trait FROM (
        SELECT file_name, line_no, substr(line, strpos(line, ' | ') + 3) AS rest,
               unnest(string_split(split_part(line, ' | ', 1), ' ')) AS trait FROM body)
),
m AS (
    SELECT t.file_name, t.line_no, t.trait, c.kind,
           list_transform(string_split(t.rest, ','), lambda p: trim(string_split(p, ':')[2])) AS v
    FROM tok t JOIN trait_config c ON t.trait = c.trait
),
kept AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY file_name, trait ORDER BY line_no) AS INTEGER) AS epoch
    FROM m
    WHERE len(v) = CASE WHEN kind = 'n' THEN 3 ELSE 6 END
      AND len(list_filter(v, lambda x: x IS NULL OR NOT (regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                                      OR lower(x) = 'nan'))) = 0
),
hist AS (
    SELECT file_name, trait, kind, epoch,
           CASE WHEN lower(v[1]) = 'nan' THEN NULL ELSE CAST(v[1] AS DOUBLE) END AS train_loss,
           CASE WHEN lower(v[2]) = 'nan' THEN NULL ELSE CAST(v[2] AS DOUBLE) END AS test_loss,
           CASE WHEN kind = 'n' THEN CASE WHEN lower(v[3]) = 'nan' THEN NULL ELSE CAST(v[3] AS DOUBLE) END END AS r,
           CASE WHEN kind = 'p' THEN CASE WHEN lower(v[3]) = 'nan' THEN NULL ELSE CAST(v[3] AS DOUBLE) END END AS acc,
           CASE WHEN kind = 'p' THEN CASE WHEN lower(v[4]) = 'nan' THEN NULL ELSE CAST(v[4] AS DOUBLE) END END AS recall,
           CASE WHEN kind = 'p' THEN CASE WHEN lower(v[5]) = 'nan' THEN NULL ELSE CAST(v[5] AS DOUBLE) END END AS f1,
           CASE WHEN kind = 'p' THEN CASE WHEN lower(v[6]) = 'nan' THEN NULL ELSE CAST(v[6] AS DOUBLE) END END AS precision
    FROM kept
),
lng AS (
    SELECT file_name, trait, kind, series, epoch, value FROM (
        UNPIVOT hist ON train_loss, test_loss, r, acc, recall, f1, precision INTO NAME series VALUE value)
    WHERE (kind = 'n' AND series IN ('train_loss', 'test_loss', 'r'))
       OR (kind = 'p' AND series IN ('train_loss', 'test_loss', 'acc', 'recall', 'f1', 'precision'))
),
cmp AS (
    SELECT trait, series, epoch,
           avg(CASE WHEN size = 2000 THEN value END) AS n2000, avg(CASE WHEN size = 5000 THEN value END) AS n5000,
           avg(CASE WHEN size = 8000 THEN value END) AS n8000, avg(CASE WHEN size = 10000 THEN value END) AS n10000
    FROM (SELECT *, TRY_CAST(list_filter(string_split(file_name, '_'), lambda x: regexp_full_match(x, '[0-9]+'))[1] AS INTEGER) AS size
          FROM lng WHERE series <> 'train_loss')
    WHERE size IN (2000, 5000, 8000, 10000)
    GROUP BY trait, series, epoch
)
SELECT trait, series, epoch, n2000, n5000, n8000, n10000 FROM cmp
