WITH busiest AS (
    SELECT nom_entreprise FROM f_offres JOIN d_entreprise USING (id_entreprise)
    WHERE trim(nom_entreprise, $SPACES) != '' GROUP BY nom_entreprise
    ORDER BY count(DISTINCT id_offre) DESC, nom_entreprise LIMIT 1
), details AS (
    SELECT DISTINCT libelle_emploi, nom_entreprise, type_poste, ville, date_posted
    FROM offers_clean JOIN d_entreprise USING (id_entreprise) JOIN busiest USING (nom_entreprise)
    LEFT JOIN d_type_poste USING (id_type_poste) LEFT JOIN city_dimension_clean USING (id_ville)
)
SELECT row_number() OVER (
    ORDER BY strip_accents(lower(libelle_emploi)) NULLS FIRST, libelle_emploi, date_posted NULLS FIRST,
        ville NULLS FIRST, type_poste NULLS FIRST
) AS position, *
FROM details
