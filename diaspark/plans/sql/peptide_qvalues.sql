WITH
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
sc AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2),
pgs AS (SELECT sc.run_id, sc.feature_id, f.precursor_id, sc.score, sc.qvalue, sc.rank, f.exp_rt, f.delta_rt FROM sc JOIN feat f ON f.run_id = sc.run_id AND f.id = sc.feature_id),
red AS (SELECT run_id, precursor_id, feature_id, score FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, precursor_id ORDER BY score DESC, feature_id) AS r FROM pgs WHERE score IS NOT NULL) WHERE r = 1),
ent AS (SELECT pb.peptide_id, pe.decoy, pb.score FROM
  (SELECT pr.peptide_id, MAX(red.score) AS score FROM red JOIN precursor pr ON pr.id = red.precursor_id GROUP BY pr.peptide_id) pb
  JOIN peptide pe ON pe.id = pb.peptide_id),
gq_pts AS (
  SELECT score,
    SUM(CASE WHEN (TRUE) AND decoy = 0 THEN 1 ELSE 0 END) AS t,
    SUM(CASE WHEN (TRUE) AND decoy = 1 THEN 1 ELSE 0 END) AS d,
    SUM(CASE WHEN (TRUE) THEN 1 ELSE 0 END) AS c
  FROM ent WHERE score IS NOT NULL GROUP BY ALL),
gq_cum AS (
  SELECT score, c,
    SUM(t) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tg,
    SUM(d) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS dg
  FROM gq_pts),
gq_fdr AS (
  SELECT score,
    CASE WHEN c = 0 THEN NULL WHEN tg = 0 THEN 1.0 ELSE LEAST(1.0, CAST(dg AS DOUBLE) / CAST(tg AS DOUBLE)) END AS fdr
  FROM gq_cum),
gq AS (
  SELECT score, MIN(fdr) OVER (ORDER BY score ROWS UNBOUNDED PRECEDING) AS qvalue FROM gq_fdr)
SELECT ent.peptide_id, ent.decoy, ent.score, gq.qvalue FROM ent JOIN gq ON gq.score = ent.score
