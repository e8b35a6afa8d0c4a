WITH o AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY output_id ORDER BY logged_at) AS rn
                                FROM eval_outputs) WHERE rn = 1
),
k AS (SELECT o.*, c.kind FROM o JOIN trait_config c ON o.trait = c.trait),
s AS (
    SELECT *, label IS NOT NULL AND len(list_filter(scores, lambda x: isnan(x))) = 0 AS usable,
           CASE WHEN len(scores) > 0 AND len(list_filter(scores, lambda x: isnan(x))) = 0
                THEN CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) END AS pred_idx,
           CAST(scores[1] AS DOUBLE) AS pv, CAST(list_max(scores) AS DOUBLE) AS mx
    FROM k
),
l AS (
    SELECT *, CASE WHEN kind = 'n' THEN CASE WHEN abs(pv - label) < 1 THEN (pv - label) * (pv - label) / 2
                                             ELSE abs(pv - label) - 0.5 END
                   ELSE mx + ln(list_sum(list_transform(scores, lambda x: exp(CAST(x AS DOUBLE) - mx))))
                        - CAST(scores[CAST(label AS INTEGER) + 1] AS DOUBLE) END AS loss
    FROM s
),
losses AS (
    SELECT run_name, trait, epoch, phase, avg(bl) AS loss, CAST(count(bl) AS INTEGER) AS n_batches
    FROM (SELECT run_name, trait, epoch, phase, batch_no, avg(loss) AS bl FROM l WHERE usable
          GROUP BY run_name, trait, epoch, phase, batch_no)
    GROUP BY run_name, trait, epoch, phase
),
reg AS (
    SELECT run_name, trait, epoch, count(*) AS n, avg(loss) AS smooth_l1, avg((pv - label) * (pv - label)) AS mse,
           CASE WHEN count(*) >= 2 AND stddev_pop(pv) > 0 AND stddev_pop(label) > 0
                THEN covar_pop(pv, label) / (stddev_pop(pv) * stddev_pop(label)) END AS r
    FROM l WHERE usable AND phase = 'test' AND kind = 'n'
    GROUP BY run_name, trait, epoch
),
t AS (
    SELECT run_name, trait, epoch, batch_no, CAST(label AS INTEGER) AS truth, pred_idx AS pred
    FROM l WHERE usable AND phase = 'test' AND kind = 'p'
),
cls AS (
    SELECT run_name, trait, epoch, truth AS c FROM t
    UNION SELECT run_name, trait, epoch, pred AS c FROM t WHERE pred IS NOT NULL
),
pc AS (
    SELECT run_name, trait, epoch, c,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rc
    FROM (SELECT cls.run_name, cls.trait, cls.epoch, cls.c,
                 sum(CASE WHEN t.truth = cls.c AND t.pred = cls.c THEN 1 ELSE 0 END) AS tp,
                 sum(CASE WHEN t.truth <> cls.c AND t.pred = cls.c THEN 1 ELSE 0 END) AS fp,
                 sum(CASE WHEN t.truth = cls.c AND (t.pred IS NULL OR t.pred <> cls.c) THEN 1 ELSE 0 END) AS fn
          FROM cls JOIN t ON cls.run_name = t.run_name AND cls.trait = t.trait AND cls.epoch = t.epoch
          GROUP BY cls.run_name, cls.trait, cls.epoch, cls.c)
),
clsm AS (
    SELECT a.run_name, a.trait, a.epoch, a.n, a.acc, b.precision, b.recall, b.f1
    FROM (SELECT run_name, trait, epoch, count(*) AS n,
                 avg(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS acc FROM t GROUP BY run_name, trait, epoch) a
    LEFT JOIN (SELECT run_name, trait, epoch, avg(p) AS precision, avg(rc) AS recall,
                      avg(CASE WHEN p + rc > 0 THEN 2 * p * rc / (p + rc) ELSE 0 END) AS f1
               FROM pc GROUP BY run_name, trait, epoch) b
      ON a.run_name = b.run_name AND a.trait = b.trait AND a.epoch = b.epoch
),
hist AS (
    SELECT g.run_name, g.trait, g.kind, g.epoch,
           tr.loss AS train_loss, te.loss AS test_loss, reg.mse, reg.r,
           clsm.acc, clsm.precision, clsm.recall, clsm.f1
    FROM (SELECT DISTINCT run_name, trait, kind, epoch FROM k) g
    LEFT JOIN losses tr ON tr.run_name = g.run_name AND tr.trait = g.trait AND tr.epoch = g.epoch AND tr.phase = 'train'
    LEFT JOIN losses te ON te.run_name = g.run_name AND te.trait = g.trait AND te.epoch = g.epoch AND te.phase = 'test'
    LEFT JOIN reg ON reg.run_name = g.run_name AND reg.trait = g.trait AND reg.epoch = g.epoch
    LEFT JOIN clsm ON clsm.run_name = g.run_name AND clsm.trait = g.trait AND clsm.epoch = g.epoch
),
marked AS (
    SELECT *, coalesce(CASE WHEN kind = 'n' THEN cs >= bb ELSE cs > bb END, false) AS saved
    FROM (SELECT *, greatest(0.0, coalesce(max(cs) OVER (PARTITION BY run_name, trait ORDER BY epoch
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) AS bb
          FROM (SELECT *, CASE WHEN kind = 'n' THEN r ELSE (acc + precision + recall + f1) / 4 END AS cs FROM hist))
),
best AS (
    SELECT * EXCLUDE (rn, sc) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_name, trait ORDER BY sc DESC, epoch) AS rn
        FROM (SELECT *, CASE WHEN kind = 'n' THEN r ELSE acc + precision + recall + f1 END AS sc FROM hist)
        WHERE sc IS NOT NULL) WHERE rn = 1
),
kk AS (SELECT run_name, trait, max(len(scores)) AS kmax FROM k WHERE kind = 'p' GROUP BY run_name, trait),
conf AS (
    SELECT g.run_name, g.trait, CAST(g.epoch AS INTEGER) AS epoch, CAST(g.ti AS INTEGER) AS true_idx,
           CAST(g.pj AS INTEGER) AS pred_idx, count(t.truth) AS n
    FROM (SELECT b.run_name, b.trait, b.epoch, ti, unnest(range(kk.kmax)) AS pj
          FROM (SELECT b.run_name, b.trait, b.epoch, unnest(range(kk.kmax)) AS ti
                FROM best b JOIN kk ON b.run_name = kk.run_name AND b.trait = kk.trait) b
          JOIN kk ON b.run_name = kk.run_name AND b.trait = kk.trait) g
    LEFT JOIN t ON t.run_name = g.run_name AND t.trait = g.trait AND t.epoch = g.epoch
               AND t.truth = g.ti AND t.pred = g.pj
    GROUP BY g.run_name, g.trait, g.epoch, g.ti, g.pj
)
SELECT run_name, trait, CAST(epoch AS INTEGER) AS epoch, score, coalesce(score > bb, false) AS saved
FROM (SELECT *, greatest(0.0, coalesce(max(score) OVER (PARTITION BY run_name, trait ORDER BY epoch
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)) AS bb
      FROM (SELECT *, (acc + precision + recall + f1) / 4 AS score FROM clsm))
