WITH companies AS (
    SELECT nom_entreprise, arg_max(ville, object_id) AS place, count(*) AS n_pages
    FROM eav_pivot_wide WHERE type_fichier = 'GLASSDOOR_SOC' AND nom_entreprise IS NOT NULL GROUP BY ALL
)
SELECT nom_entreprise, ville AS siege_social, pays, n_pages
FROM companies JOIN place_labels_cleaned ON place IS NOT DISTINCT FROM label
