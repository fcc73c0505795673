WITH
t AS (SELECT DISTINCT * FROM transition),
p AS (SELECT DISTINCT * FROM precursor),
pe AS (SELECT DISTINCT * FROM peptide),
m AS (SELECT DISTINCT * FROM peptide_protein_mapping),
pr AS (SELECT DISTINCT * FROM protein),
c AS (
  SELECT 'missing_parent' AS "check", 'transition' AS table_name, COUNT(*) AS rows FROM t WHERE precursor_id NOT IN (SELECT id FROM p)
  UNION ALL SELECT 'missing_parent', 'precursor', COUNT(*) FROM p WHERE peptide_id NOT IN (SELECT id FROM pe)
  UNION ALL SELECT 'missing_parent', 'peptide_protein_mapping', COUNT(*) FROM m WHERE peptide_id NOT IN (SELECT id FROM pe) OR protein_id NOT IN (SELECT id FROM pr)
  UNION ALL SELECT 'decoy_mismatch', 'transition', COUNT(*) FROM (SELECT DISTINCT t.* FROM t JOIN p ON p.id = t.precursor_id WHERE t.decoy <> p.decoy)
  UNION ALL SELECT 'decoy_mismatch', 'precursor', COUNT(*) FROM (SELECT DISTINCT p.* FROM p JOIN pe ON pe.id = p.peptide_id WHERE p.decoy <> pe.decoy)
  UNION ALL SELECT 'decoy_mismatch', 'peptide_protein_mapping', COUNT(*) FROM (SELECT DISTINCT m.* FROM m JOIN pe ON pe.id = m.peptide_id JOIN pr ON pr.id = m.protein_id WHERE pe.decoy <> pr.decoy)
  UNION ALL SELECT 'duplicate_id', 'transition', COUNT(*) FROM t WHERE id IN (SELECT id FROM t GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'duplicate_id', 'precursor', COUNT(*) FROM p WHERE id IN (SELECT id FROM p GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'duplicate_id', 'peptide', COUNT(*) FROM pe WHERE id IN (SELECT id FROM pe GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'duplicate_id', 'protein', COUNT(*) FROM pr WHERE id IN (SELECT id FROM pr GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'unmapped_peptide', 'peptide', COUNT(*) FROM pe WHERE id NOT IN (SELECT peptide_id FROM m))
SELECT "check", table_name, rows FROM c WHERE rows > 0
