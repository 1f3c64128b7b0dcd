SELECT row_number() OVER (ORDER BY min(place)) AS id_entreprise, id AS id_secteur, nom_entreprise, taille
FROM ordered_records LEFT JOIN label_dimensions_build ON dimension = 'd_secteur' AND label = secteur
GROUP BY nom_entreprise, taille, id
