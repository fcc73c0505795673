WITH
ft AS (SELECT DISTINCT run_id, feature_id, transition_id,
    CASE WHEN lower(CAST(area_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE area_intensity END AS area_intensity,
    CASE WHEN lower(CAST(total_area_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE total_area_intensity END AS total_area_intensity,
    CASE WHEN lower(CAST(apex_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE apex_intensity END AS apex_intensity,
    CASE WHEN lower(CAST(total_mi AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE total_mi END AS total_mi,
    CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END AS var_intensity_score,
    CASE WHEN lower(CAST(var_intensity_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_ratio_score END AS var_intensity_ratio_score,
    CASE WHEN lower(CAST(var_log_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_intensity END AS var_log_intensity,
    CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END AS var_xcorr_coelution,
    CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END AS var_xcorr_shape,
    CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END AS var_log_sn_score,
    CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END AS var_massdev_score,
    CASE WHEN lower(CAST(var_mi_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_score END AS var_mi_score,
    CASE WHEN lower(CAST(var_mi_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_ratio_score END AS var_mi_ratio_score,
    CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END AS var_isotope_correlation_score,
    CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END AS var_isotope_overlap_score
  FROM feature_transition),
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
sc AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2),
map AS (SELECT DISTINCT peptide_id, protein_id FROM peptide_protein_mapping),
spep AS (SELECT peptide_id, qvalue FROM score_peptide WHERE context = 'global'),
sprot AS (SELECT protein_id, qvalue FROM score_protein WHERE context = 'global'),
frag AS (
  SELECT ft.run_id, ft.feature_id, ft.transition_id, map.protein_id, f.precursor_id, pr.peptide_id,
    ft.apex_intensity, ft.var_intensity_score, f.exp_rt AS rt_apex, f.left_width AS rt_start, f.right_width AS rt_end,
    sc.score AS peakgroup_score, sc.qvalue AS peakgroup_qvalue, sc.rank AS peakgroup_rank,
    t.annotation AS transition_annotation, pr.charge AS precursor_charge, pr.decoy, pe.modified_sequence,
    p.protein_accession, spep.qvalue AS peptide_qvalue, sprot.qvalue AS protein_qvalue,
    ft.var_intensity_ratio_score, ft.var_log_intensity, ft.var_xcorr_coelution, ft.var_xcorr_shape, ft.var_log_sn_score, ft.var_massdev_score, ft.var_mi_score, ft.var_mi_ratio_score, ft.var_isotope_correlation_score, ft.var_isotope_overlap_score,
    ft.area_intensity, ft.total_area_intensity, ft.total_mi, pr.precursor_mz, pe.unmodified_sequence
  FROM ft
  JOIN feat f ON f.run_id = ft.run_id AND f.id = ft.feature_id
  JOIN sc ON sc.run_id = ft.run_id AND sc.feature_id = ft.feature_id
  JOIN transition t ON t.id = ft.transition_id
  JOIN precursor pr ON pr.id = f.precursor_id
  JOIN peptide pe ON pe.id = pr.peptide_id
  JOIN map ON map.peptide_id = pe.id
  JOIN protein p ON p.id = map.protein_id
  JOIN spep ON spep.peptide_id = pe.id
  JOIN sprot ON sprot.protein_id = p.id),
fs AS (SELECT *, var_xcorr_shape + var_isotope_correlation_score + var_mi_ratio_score + var_log_sn_score - var_xcorr_coelution - CAST(0.1 AS DOUBLE) * var_massdev_score AS fragment_score FROM frag),
fq_pts AS (
  SELECT run_id, fragment_score,
    SUM(CASE WHEN (TRUE) AND decoy = 0 THEN 1 ELSE 0 END) AS t,
    SUM(CASE WHEN (TRUE) AND decoy = 1 THEN 1 ELSE 0 END) AS d,
    SUM(CASE WHEN (TRUE) THEN 1 ELSE 0 END) AS c
  FROM fs WHERE fragment_score IS NOT NULL GROUP BY ALL),
fq_cum AS (
  SELECT run_id, fragment_score, c,
    SUM(t) OVER (PARTITION BY run_id ORDER BY fragment_score DESC ROWS UNBOUNDED PRECEDING) AS tg,
    SUM(d) OVER (PARTITION BY run_id ORDER BY fragment_score DESC ROWS UNBOUNDED PRECEDING) AS dg
  FROM fq_pts),
fq_fdr AS (
  SELECT run_id, fragment_score,
    CASE WHEN c = 0 THEN NULL WHEN tg = 0 THEN 1.0 ELSE LEAST(1.0, CAST(dg AS DOUBLE) / CAST(tg AS DOUBLE)) END AS fdr
  FROM fq_cum),
fq AS (
  SELECT run_id, fragment_score, MIN(fdr) OVER (PARTITION BY run_id ORDER BY fragment_score ROWS UNBOUNDED PRECEDING) AS qvalue FROM fq_fdr),
scored AS (SELECT fs.*, fq.qvalue AS fragment_qvalue FROM fs LEFT JOIN fq ON fq.run_id = fs.run_id AND fq.fragment_score = fs.fragment_score),
gtab AS (
  SELECT p.id AS protein_id, p.protein_accession, sprot.qvalue AS protein_qvalue, pe.id AS peptide_id,
    pe.modified_sequence, spep.qvalue AS peptide_qvalue, pe.decoy, pr.id AS precursor_id
  FROM protein p
  JOIN sprot ON sprot.protein_id = p.id
  JOIN map ON map.protein_id = p.id
  JOIN spep ON spep.peptide_id = map.peptide_id
  JOIN peptide pe ON pe.id = map.peptide_id
  JOIN precursor pr ON pr.peptide_id = pe.id),
allow AS (
  SELECT DISTINCT protein_accession, modified_sequence FROM gtab
  WHERE decoy = 0 AND protein_qvalue < 0.01 AND peptide_qvalue < 0.01),
arows AS (
  SELECT * FROM scored s WHERE EXISTS (
    SELECT 1 FROM allow a WHERE a.protein_accession = s.protein_accession AND a.modified_sequence = s.modified_sequence)),
plist AS (SELECT DISTINCT run_id, precursor_id, protein_accession, modified_sequence, precursor_charge FROM arows),
kept AS (SELECT * FROM arows WHERE peakgroup_qvalue < 0.01 AND fragment_qvalue < 0.01),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, precursor_id
    ORDER BY fragment_qvalue, feature_id, transition_id, protein_id) AS rn FROM kept),
vals AS (
  SELECT run_id, precursor_id, COALESCE(SUM(apex_intensity), 0.0) AS intensity, MEDIAN(rt_apex) AS rt
  FROM ranked WHERE rn <= 3 GROUP BY run_id, precursor_id),
quant AS (
  SELECT plist.run_id, plist.precursor_id, plist.protein_accession, plist.modified_sequence, plist.precursor_charge,
    vals.intensity, vals.rt
  FROM plist LEFT JOIN vals ON vals.run_id = plist.run_id AND vals.precursor_id = plist.precursor_id)
, per_run AS (SELECT DISTINCT run_id, precursor_id, rt FROM quant WHERE rt IS NOT NULL),
stats AS (SELECT precursor_id, MEDIAN(rt) AS consensus_rt, COUNT(*) AS runs FROM per_run GROUP BY precursor_id)
SELECT p.precursor_id, p.run_id, p.rt, s.consensus_rt, p.rt - s.consensus_rt AS deviation, s.runs
FROM per_run p JOIN stats s ON s.precursor_id = p.precursor_id
