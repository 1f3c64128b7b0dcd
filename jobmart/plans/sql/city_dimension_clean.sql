SELECT id_ville, cleaned.ville, pays
FROM d_ville JOIN place_labels_cleaned cleaned ON d_ville.ville IS NOT DISTINCT FROM label
