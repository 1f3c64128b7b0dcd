-- The page records with their place in record order and the first two words of their title.
SELECT *, row_number() OVER (ORDER BY object_id::VARCHAR, type_fichier) AS place,
    array_to_string(regexp_split_to_array(libelle_emploi, '[\t-\r\x85\pZ]+')[:2], ' ') AS title_start
FROM eav_pivot_wide
