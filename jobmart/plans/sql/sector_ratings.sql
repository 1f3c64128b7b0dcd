WITH reviews AS (
    SELECT DISTINCT secteur, id_avis, id_note, note
    FROM sector_default_member LEFT JOIN company_dimension_clean USING (id_secteur)
    LEFT JOIN f_avis USING (id_entreprise) LEFT JOIN d_note USING (id_note)
), scores AS (
    SELECT secteur, avg(note) AS avg_note FROM (SELECT DISTINCT secteur, id_note, note FROM reviews) GROUP BY ALL
)
SELECT secteur, count(id_avis) AS nb_avis, avg_note, avg(note) AS avg_note_ponderee,
    avg(avg_note) OVER () AS avg_note_secteur
FROM reviews JOIN scores USING (secteur) GROUP BY secteur, avg_note
