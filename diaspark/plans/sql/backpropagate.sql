WITH
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
map AS (SELECT DISTINCT peptide_id, protein_id FROM peptide_protein_mapping),
spep AS (SELECT peptide_id, qvalue FROM score_peptide WHERE context = 'global'),
sprot AS (SELECT protein_id, qvalue FROM score_protein WHERE context = 'global')
SELECT f.run_id, f.id AS feature_id, pr.peptide_id, map.protein_id, spep.qvalue AS peptide_qvalue, sprot.qvalue AS protein_qvalue
FROM feat f JOIN precursor pr ON pr.id = f.precursor_id JOIN map ON map.peptide_id = pr.peptide_id
LEFT JOIN spep ON spep.peptide_id = pr.peptide_id LEFT JOIN sprot ON sprot.protein_id = map.protein_id
