SELECT id_entreprise, company.nom_entreprise, secteur, taille, categorie,
    coalesce(siege_social, 'Inconnu') AS siege_social, coalesce(pays, 'Inconnu') AS pays, note, etoiles
FROM company_dimension_clean company JOIN company_ratings USING (id_entreprise)
LEFT JOIN sector_default_member USING (id_secteur)
LEFT JOIN company_headquarters office ON office.nom_entreprise = trim(company.nom_entreprise, $SPACES)
