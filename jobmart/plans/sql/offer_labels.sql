-- Every offer row with its day, sector and level.
SELECT offers.*, year(jour)::INT AS annee, secteur, type_poste
FROM offer_days offers
LEFT JOIN company_dimension_clean USING (id_entreprise)
LEFT JOIN sector_default_member USING (id_secteur)
LEFT JOIN d_type_poste USING (id_type_poste)
