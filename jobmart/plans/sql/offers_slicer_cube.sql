SELECT concat('s-'[1 + grouping(secteur)], 't-'[1 + grouping(type_poste)], 'v-'[1 + grouping(ville)], 'a-'[1
    + grouping(annee)])
        AS selection,
    secteur, type_poste, ville, annee, count(DISTINCT id_offre) AS nb_offres,
    count(DISTINCT id_entreprise) AS nb_entreprises
FROM offer_labels LEFT JOIN city_dimension_clean USING (id_ville)
GROUP BY CUBE (secteur, type_poste, ville, annee) HAVING count(*) > 0
