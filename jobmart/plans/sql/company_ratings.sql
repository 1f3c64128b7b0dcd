WITH given AS (
    SELECT id_entreprise, id_secteur, id_note, note
    FROM f_avis JOIN d_note USING (id_note) JOIN company_dimension_clean USING (id_entreprise)
), by_company AS (
    SELECT id_entreprise, avg(note) AS note_entreprise
    FROM (SELECT DISTINCT id_entreprise, id_note, note FROM given) GROUP BY ALL
), by_sector AS (
    SELECT id_secteur, avg(note) AS note_secteur
    FROM (SELECT DISTINCT id_secteur, id_note, note FROM given) GROUP BY ALL
)
SELECT id_entreprise, note_entreprise, note_secteur, coalesce(note_entreprise, note_secteur) AS note,
    round(round(note, 9)) AS arrondi_note,
    CASE WHEN arrondi_note BETWEEN 1 AND 5 THEN repeat('⭐', arrondi_note::INT) ELSE '' END AS etoiles
FROM company_dimension_clean LEFT JOIN by_company USING (id_entreprise) LEFT JOIN by_sector USING (id_secteur)
