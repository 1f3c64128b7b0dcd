WITH facts AS (
    SELECT 'f_offres' AS fact, id_offre AS fact_id, [
        id_offre::VARCHAR, id_entreprise::VARCHAR, id_ville::VARCHAR, id_type_poste::VARCHAR, libelle_emploi, contenu,
        strftime(date_posted, '%d/%m/%Y')
    ] AS fields
    FROM offers_clean
    UNION ALL
    SELECT 'f_avis', id_avis, [
        id_avis::VARCHAR, id_note::VARCHAR, coalesce(strftime(date_publication, '%d/%m/%Y'), date_texte), contenu_avis,
        inconvenient, avantage, id_entreprise::VARCHAR
    ]
    FROM reviews_clean
)
SELECT fact, fact_id, array_to_string(list_transform(fields, lambda field:
    CASE WHEN field IS NULL THEN 'NULL' WHEN contains(field, '"') THEN '"' || replace(field, '"', '""') || '"'
        ELSE field END
), ',') AS line
FROM facts
