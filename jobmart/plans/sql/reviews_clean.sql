SELECT id_avis, id_note, jour AS date_publication, CASE WHEN form = 'unreadable' THEN date_texte END AS date_texte,
    contenu_avis, inconvenient, avantage, id_entreprise
FROM review_texts_cleaned JOIN review_dates_parse USING (id_avis) WHERE has_content
