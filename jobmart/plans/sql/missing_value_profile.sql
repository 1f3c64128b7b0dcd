WITH text_columns(table_name, names) AS (
    VALUES ('f_offres', ['libelle_emploi', 'contenu', 'date_posted']),
        ('f_avis', ['date_publication', 'contenu_avis', 'inconvenient', 'avantage']),
        ('d_entreprise', ['id_secteur', 'nom_entreprise', 'taille']),
        ('d_ville', ['ville'])
), cells AS (
    SELECT name, text FROM f_offres UNPIVOT INCLUDE NULLS (text FOR name IN (libelle_emploi, contenu, date_posted))
    UNION ALL SELECT name, text
    FROM f_avis UNPIVOT INCLUDE NULLS (text FOR name IN (date_publication, contenu_avis, inconvenient, avantage))
    UNION ALL SELECT name, text
    FROM d_entreprise UNPIVOT INCLUDE NULLS (text FOR name IN (id_secteur, nom_entreprise, taille))
    UNION ALL SELECT 'ville', ville FROM d_ville
)
SELECT table_name, column_name, count(name) AS n_rows, count(name) - count(text) AS n_null,
    count(*) FILTER (trim(text, $SPACES) = '') AS n_blank,
    count(*) FILTER (trim(text, $SPACES) = 'NULL') AS n_null_word,
    count(*) FILTER (lower(trim(text, $SPACES)) IN ('inconnu', 'none', 'nan')) AS n_unknown,
    n_rows - n_null - n_blank - n_null_word - n_unknown AS n_filled
FROM (SELECT table_name, unnest(names) AS column_name FROM text_columns) LEFT JOIN cells ON name = column_name
GROUP BY table_name, column_name
