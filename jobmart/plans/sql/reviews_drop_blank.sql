SELECT id_avis, id_note, date_publication, contenu_avis, inconvenient, avantage, id_entreprise
FROM f_avis WHERE trim(contenu_avis, $SPACES) != ''
