WITH scanned AS (
    SELECT id_entreprise, lower(trim(coalesce(taille, ''), $SPACES)) AS wording,
        list_transform(regexp_extract_all(wording, '\d{1,3}(?:[ \xA0]\d{3})*'),
                       lambda number: regexp_replace(number, '\D', '', 'g')::BIGNUM) AS numbers
    FROM d_entreprise
)
SELECT id_entreprise, len(numbers)::INT AS n_numbers, try_cast(list_max(numbers)::VARCHAR AS BIGINT) AS max_number,
    CASE WHEN wording IN ('', 'inconnu') THEN 'Inconnu'
         WHEN contains(wording, 'plus de') THEN 'Grande entreprise'
         WHEN len(numbers) = 0 AND regexp_matches(wording, 'petite|pm|tpe') THEN 'PME'
         WHEN list_max(numbers) >= 1000 THEN 'Grande entreprise'
         WHEN list_max(numbers) >= 1 THEN 'PME'
         ELSE 'Autre' END AS categorie
FROM scanned
