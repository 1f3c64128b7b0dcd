WITH stored AS (
    SELECT 'd_ville' AS dimension, id_ville AS id, ville AS label FROM d_ville
    UNION ALL SELECT 'd_secteur', id_secteur, secteur FROM d_secteur
    UNION ALL SELECT 'd_type_poste', id_type_poste, type_poste FROM d_type_poste
), last_ids AS (
    SELECT dimension, max(id) AS last_id FROM stored GROUP BY ALL
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT dimension,
    greatest(coalesce(last_id, 0), if(dimension = 'd_secteur', 42, NULL))
        + row_number() OVER (PARTITION BY dimension ORDER BY id),
    label, true
FROM label_dimensions_build batch LEFT JOIN last_ids USING (dimension)
WHERE NOT EXISTS (SELECT 1 FROM stored WHERE stored.dimension = batch.dimension
    AND trim(stored.label, $SPACES) = batch.label)
