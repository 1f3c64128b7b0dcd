WITH cleaned AS (
    SELECT *, list_transform([libelle_emploi, contenu], lambda text: text
        .trim($SPACES).regexp_replace('^"$', '').regexp_replace('(?s)^"(.*)"$', '\1').replace('\n', ' ')
        .ltrim('-•' || $SPACES).replace(',', ' ').regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g').trim()
    ) AS texts
    FROM offer_days
)
SELECT id_offre, id_entreprise, id_ville, id_type_poste,
    nullif(nullif(texts[1], ''), 'NULL') AS libelle_emploi, nullif(nullif(texts[2], ''), 'NULL') AS contenu,
    posted AS date_posted
FROM cleaned
