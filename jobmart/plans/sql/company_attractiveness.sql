WITH counted AS (
    SELECT id_entreprise, nom_entreprise,
        (SELECT count(DISTINCT id_offre) FROM f_offres WHERE id_entreprise = company.id_entreprise) AS nb_offres,
        (SELECT count(DISTINCT id_avis) FROM f_avis WHERE id_entreprise = company.id_entreprise) AS nb_avis
    FROM d_entreprise company
)
SELECT *, nullif(nb_offres * nb_avis, 0) AS attractivite FROM counted
