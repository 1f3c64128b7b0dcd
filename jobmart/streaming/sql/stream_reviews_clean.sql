SELECT DISTINCT id_avis, id_entreprise, nom_entreprise, note, date_publication, contenu_avis, inconvenient, avantage
FROM reviews_clean LEFT JOIN d_note USING (id_note) LEFT JOIN d_entreprise USING (id_entreprise)
