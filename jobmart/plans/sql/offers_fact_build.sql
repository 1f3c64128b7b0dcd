WITH offers AS (
    SELECT *, coalesce(nom_entreprise, entreprise) AS employer FROM ordered_records
    WHERE libelle_emploi IS NOT NULL OR texte IS NOT NULL
), companies AS (
    SELECT *, max(id_entreprise) OVER (PARTITION BY nom_entreprise, taille) AS latest FROM company_dimension_build
)
SELECT row_number() OVER (ORDER BY place) AS id_offre,
    coalesce(
        (SELECT max(latest) FROM companies c WHERE c.nom_entreprise = employer
            AND c.taille IS NOT DISTINCT FROM offers.taille),
        (SELECT arg_min(latest, id_entreprise) FROM companies c WHERE c.nom_entreprise = employer)
    ) AS id_entreprise,
    (SELECT id FROM label_dimensions_build WHERE dimension = 'd_ville' AND label = ville) AS id_ville,
    (SELECT id FROM label_dimensions_build
     WHERE dimension = 'd_type_poste' AND label = coalesce(niveau_hierarchique, title_start)) AS id_type_poste,
    libelle_emploi, texte AS contenu, date_posted
FROM offers
