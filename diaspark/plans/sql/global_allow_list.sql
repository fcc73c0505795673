WITH
map AS (SELECT DISTINCT peptide_id, protein_id FROM peptide_protein_mapping),
spep AS (SELECT peptide_id, qvalue FROM score_peptide WHERE context = 'global'),
sprot AS (SELECT protein_id, qvalue FROM score_protein WHERE context = 'global'),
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
  WHERE decoy = 0 AND protein_qvalue < 0.01 AND peptide_qvalue < 0.01)
SELECT * FROM allow
