WITH counts AS (
    SELECT 'annee' AS grain, year(jour)::INT AS period, period::VARCHAR AS label, count(DISTINCT id_offre) AS nb_offres
    FROM offer_days GROUP BY period
    UNION ALL
    SELECT 'mois', mois, mois_nom, count(DISTINCT id_offre)
    FROM offer_days LEFT JOIN french_months ON mois = month(jour) GROUP BY mois, mois_nom
)
SELECT *, avg(nb_offres) OVER (PARTITION BY grain) AS mean_line FROM counts
