-- Numbers linked through shared trimmed, lower-cased names, closed transitively.
WITH RECURSIVE edges AS (
  SELECT DISTINCT phone_number,
         lower(regexp_replace(name, '^[ \t\n\r\f\x{0B}]+|[ \t\n\r\f\x{0B}]+$', '', 'g')) AS k
  FROM contacts
), used AS (SELECT * FROM edges WHERE k IS NOT NULL AND k <> ''),
links AS (
  SELECT DISTINCT a.phone_number AS a, b.phone_number AS b FROM used a JOIN used b ON a.k = b.k
), reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
), clusters AS (
  SELECT a AS phone_number, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM reach GROUP BY a
)
SELECT phone_number, cluster_id, CAST(cluster_size AS BIGINT) AS cluster_size FROM clusters
