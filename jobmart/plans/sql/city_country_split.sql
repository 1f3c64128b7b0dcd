SELECT id_ville, city_part, country_part, detected
FROM d_ville JOIN place_labels_split ON ville IS NOT DISTINCT FROM label
