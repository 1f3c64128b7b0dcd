SELECT id_entreprise,
    trim(regexp_replace(lower(coalesce(nom_entreprise, '')), '[^\pL\pN]+', ' ', 'g')) AS nom_normalise,
    len(list_filter([nom_entreprise, taille, categorie],
        lambda value: lower(trim(coalesce(value, ''), $SPACES)) IN ('', 'inconnu', 'none', 'nan')))::INT AS nb_inconnu
FROM company_dimension_clean
