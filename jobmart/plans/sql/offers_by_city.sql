SELECT ville, count(DISTINCT id_offre) AS nb_offres
FROM f_offres LEFT JOIN city_dimension_clean USING (id_ville) GROUP BY ville
