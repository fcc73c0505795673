WITH
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
sc AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2),
pgs AS (SELECT sc.run_id, sc.feature_id, f.precursor_id, sc.score, sc.qvalue, sc.rank, f.exp_rt, f.delta_rt FROM sc JOIN feat f ON f.run_id = sc.run_id AND f.id = sc.feature_id),
pgr AS (SELECT pgs.run_id, pgs.feature_id, pgs.precursor_id, pgs.score, pr.decoy,
  CASE WHEN pgs.score IS NOT NULL THEN CAST(RANK() OVER (PARTITION BY pgs.run_id, pgs.precursor_id ORDER BY pgs.score DESC NULLS LAST) AS INTEGER) END AS rank
  FROM pgs JOIN precursor pr ON pr.id = pgs.precursor_id),
pq_pts AS (
  SELECT run_id, score,
    SUM(CASE WHEN (rank = 1) AND decoy = 0 THEN 1 ELSE 0 END) AS t,
    SUM(CASE WHEN (rank = 1) AND decoy = 1 THEN 1 ELSE 0 END) AS d,
    SUM(CASE WHEN (rank = 1) THEN 1 ELSE 0 END) AS c
  FROM pgr WHERE score IS NOT NULL GROUP BY ALL),
pq_cum AS (
  SELECT run_id, score, c,
    SUM(t) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tg,
    SUM(d) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS dg
  FROM pq_pts),
pq_fdr AS (
  SELECT run_id, score,
    CASE WHEN c = 0 THEN NULL WHEN tg = 0 THEN 1.0 ELSE LEAST(1.0, CAST(dg AS DOUBLE) / CAST(tg AS DOUBLE)) END AS fdr
  FROM pq_cum),
pq AS (
  SELECT run_id, score, COALESCE(MIN(fdr) OVER (PARTITION BY run_id ORDER BY score ROWS UNBOUNDED PRECEDING), 1.0) AS qvalue FROM pq_fdr)
SELECT pgr.run_id, pgr.feature_id, pgr.rank, pq.qvalue FROM pgr LEFT JOIN pq ON pq.run_id = pgr.run_id AND pq.score = pgr.score
