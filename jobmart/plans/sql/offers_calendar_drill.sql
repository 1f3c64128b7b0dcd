WITH days AS (
    SELECT id_offre, year(jour)::INT AS annee, quarter(jour)::INT AS trimestre, month(jour)::INT AS mois,
        day(jour)::INT AS jour
    FROM offer_days WHERE jour IS NOT NULL
)
SELECT ['jour', 'mois', 'trimestre', 'annee'][1 + bit_count(grouping(trimestre, mois, jour))] AS niveau,
    annee, trimestre, mois, jour, count(DISTINCT id_offre) AS nb_offres
FROM days GROUP BY annee, ROLLUP (trimestre, mois, jour)
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, count(DISTINCT id_offre) FROM f_offres
