WITH reviews AS (
    SELECT id_avis, id_entreprise, id_note, note, etoile,
        CASE WHEN jour BETWEEN '2010-01-01' AND '2099-12-30' THEN year(jour)::INT END AS annee,
        row_number() OVER (PARTITION BY annee, id_note) = 1 AS first_with_score
    FROM f_avis JOIN review_dates_parse USING (id_avis) LEFT JOIN note_stars USING (id_note)
)
SELECT annee, etoile, count(DISTINCT id_avis) AS nb_avis, count(DISTINCT id_entreprise) AS nb_entreprises,
    avg(note) FILTER (first_with_score) AS avg_note
FROM reviews GROUP BY annee, etoile
