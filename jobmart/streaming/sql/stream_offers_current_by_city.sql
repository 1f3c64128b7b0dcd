SELECT ville, count(*) AS nb_offres
FROM offers_upsert_latest LEFT JOIN city_dimension_clean USING (id_ville) GROUP BY ville
