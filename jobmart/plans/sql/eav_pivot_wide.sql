WITH trimmed AS (
    SELECT line_no, object_id, trim(type_fichier, $SPACES) AS type_fichier, trim(colonne, $SPACES) AS colonne,
        trim(valeur, $SPACES) AS valeur
    FROM metadata_descriptives
), joined AS (
    SELECT object_id, type_fichier, colonne,
        string_agg(valeur, ' ' ORDER BY line_no) FILTER (valeur NOT IN ('', 'None', 'nan', 'NULL')) AS valeur
    FROM trimmed GROUP BY ALL
)
SELECT * FROM joined PIVOT (max(valeur) FOR colonne IN (
    'nom_entreprise', 'entreprise', 'ville', 'taille', 'secteur', 'libelle_emploi', 'texte', 'niveau_hierarchique',
    'date_posted', 'note_moy_entreprise', 'note', 'avis'
))
