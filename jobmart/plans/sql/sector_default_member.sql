SELECT id_secteur, secteur FROM d_secteur
UNION ALL
SELECT 42, 'sans secteur' WHERE 42 NOT IN (SELECT id_secteur FROM d_secteur)
