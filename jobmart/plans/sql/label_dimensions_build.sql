WITH labels AS (
    SELECT 'd_ville' AS dimension, ville AS label, place FROM ordered_records
    UNION ALL SELECT 'd_secteur', secteur, place FROM ordered_records
    UNION ALL SELECT 'd_type_poste', if(count(niveau_hierarchique) OVER () > 0, niveau_hierarchique, title_start), place
    FROM ordered_records
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY min(place)) AS id, label
FROM labels WHERE label IS NOT NULL GROUP BY dimension, label
