SELECT line_no, array_to_string(list_transform(
    [object_id::VARCHAR, type_fichier, colonne, coalesce(valeur, 'NULL')],
    lambda field: field.replace('\', '\\').replace(';', '\;').replace(chr(10), '\' || chr(10))
    .replace(chr(13), '\' || chr(13))
), ';') AS record
FROM metadata_descriptives
