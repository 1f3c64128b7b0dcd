WITH choices(slicer, value) AS (
    SELECT 'secteur', secteur FROM sector_default_member
    UNION SELECT 'type_poste', type_poste FROM d_type_poste WHERE type_poste != 'Non pertinent'
    UNION SELECT 'type_poste_archive', type_poste FROM d_type_poste
    WHERE type_poste IN ('Confirmé', 'Manager', 'Premier emploi', 'Stagiaire')
    UNION SELECT 'etoiles', etoiles FROM company_ratings
)
SELECT *, row_number() OVER (PARTITION BY slicer ORDER BY strip_accents(lower(value)), value)::INT AS position
FROM choices
