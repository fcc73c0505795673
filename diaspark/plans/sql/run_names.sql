WITH
names AS (
  SELECT id AS run_id,
    split_part(regexp_replace(regexp_replace(filename, '^.*/', ''), '^\s+|\s+$', '', 'g'), '.', 1) AS run_name,
    acquired_at
  FROM (SELECT DISTINCT id, filename, acquired_at FROM run_files)),
named AS (
  SELECT n.run_id, n.run_name, (SELECT COUNT(DISTINCT m.run_id) FROM names m WHERE m.run_name = n.run_name) > 1 AS name_collision,
    n.acquired_at
  FROM names n)
SELECT run_id, run_name, name_collision, acquired_at FROM named
