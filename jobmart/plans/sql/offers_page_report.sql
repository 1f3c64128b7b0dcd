WITH busiest AS (
    SELECT secteur FROM offers_by_sector WHERE secteur != 'sans secteur' ORDER BY nb_offres DESC, secteur LIMIT 1
), selected AS (
    SELECT * FROM offer_labels JOIN busiest USING (secteur)
    LEFT JOIN city_dimension_clean USING (id_ville) LEFT JOIN french_months ON mois = month(jour)
    WHERE type_poste = 'Premier emploi'
)
SELECT 'total' AS visual, NULL::VARCHAR AS label, count(DISTINCT id_offre) AS nb_offres FROM selected
UNION ALL SELECT 'ville', ville, count(DISTINCT id_offre) FROM selected GROUP BY ville
UNION ALL SELECT 'type_poste', type_poste, count(DISTINCT id_offre) FROM selected GROUP BY type_poste
UNION ALL SELECT 'annee', annee::VARCHAR, count(DISTINCT id_offre) FROM selected GROUP BY annee
UNION ALL SELECT 'mois', mois_nom, count(DISTINCT id_offre) FROM selected GROUP BY mois_nom
