WITH reviews AS (
    SELECT id_avis, note, secteur,
        CASE WHEN jour BETWEEN '2010-01-01' AND '2099-12-30' THEN year(jour)::INT END AS annee,
        row_number() OVER (PARTITION BY secteur, annee, id_note) = 1 AS first_with_score
    FROM f_avis JOIN review_dates_parse USING (id_avis) LEFT JOIN d_note USING (id_note)
    LEFT JOIN company_dimension_clean USING (id_entreprise) LEFT JOIN sector_default_member USING (id_secteur)
), facts AS (
    SELECT * FROM reviews UNION ALL BY NAME SELECT secteur, annee, id_offre FROM offer_labels
)
SELECT secteur, annee, count(DISTINCT id_offre) AS nb_offres, count(DISTINCT id_avis) AS nb_avis,
    avg(note) FILTER (first_with_score) AS avg_note, nullif(nb_offres * nb_avis, 0)::DOUBLE AS attractivite
FROM facts GROUP BY secteur, annee
