WITH
map AS (SELECT DISTINCT peptide_id, protein_id FROM peptide_protein_mapping)
SELECT pe.id AS peptide_id, pe.modified_sequence, pe.decoy, COUNT(DISTINCT p.id) AS proteins,
  string_agg(p.protein_accession, ';' ORDER BY p.protein_accession) AS accessions
FROM map JOIN peptide pe ON pe.id = map.peptide_id JOIN protein p ON p.id = map.protein_id
GROUP BY pe.id, pe.modified_sequence, pe.decoy HAVING COUNT(DISTINCT p.id) >= 2
