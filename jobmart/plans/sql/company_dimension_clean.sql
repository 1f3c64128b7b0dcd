WITH trimmed AS (
    SELECT id_entreprise, nom_entreprise,
        regexp_replace(trim(coalesce(id_secteur, ''), $SPACES), '\.0$', '') AS sector,
        coalesce(nullif(trim(taille, $SPACES), ''), 'Inconnu') AS size
    FROM d_entreprise WHERE trim(concat(id_secteur, nom_entreprise, taille), $SPACES) != ''
)
SELECT id_entreprise,
    CASE WHEN sector = '' THEN 42 WHEN regexp_full_match(sector, '\d{1,18}') THEN sector::BIGINT END AS id_secteur,
    nom_entreprise, size AS taille,
    CASE regexp_replace(size, '[\t-\r\x85\pZ]+', ' ', 'g')
        WHEN 'De 1 à 50 employés' THEN 'TPE'
        WHEN 'De 51 à 200 employés' THEN 'PME'
        WHEN 'Entre 201 et 500 employés' THEN 'ETI'
        WHEN 'De 501 à 1 000 employés' THEN 'Moyenne entreprise'
        WHEN 'De 1 001 à 5 000 employés' THEN 'Grande entreprise'
        WHEN 'De 5 001 à 10 000 employés' THEN 'Très grande entreprise'
        WHEN 'Plus de 10 000 employés' THEN 'Multinationale'
        WHEN 'Inconnu' THEN 'Inconnu'
        ELSE 'Autre'
    END AS categorie
FROM trimmed
