WITH reviews AS (
    SELECT *, row_number() OVER (PARTITION BY id_entreprise, id_note) = 1 AS first_with_score
    FROM (SELECT DISTINCT id_avis, id_entreprise, id_note FROM f_avis) LEFT JOIN d_note USING (id_note)
    WHERE id_entreprise IS NOT NULL
)
SELECT id_entreprise, count(*) AS nb_avis, avg(note) FILTER (first_with_score) AS note_entreprise,
    avg(note) AS note_ponderee,
    CASE WHEN round(round(note_entreprise, 9)) BETWEEN 1 AND 5 THEN repeat('⭐', round(round(note_entreprise, 9))::INT)
         ELSE '' END AS etoiles
FROM reviews GROUP BY id_entreprise
