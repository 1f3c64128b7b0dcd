-- Every review row with its three texts and its date text cleaned.
WITH cleaned AS (
    SELECT *, list_transform([contenu_avis, inconvenient, avantage, date_publication], lambda text: text
        .replace('"', '').regexp_replace('\\[nt]', ' ', 'g').regexp_replace('^[\t-\r\x85\pZ]*[-–—]+', '')
        .replace(',', ' ').regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g').trim()
    ).list_transform(lambda text: CASE WHEN text NOT IN ('', 'NULL') THEN text END) AS texts
    FROM f_avis
)
SELECT id_avis, id_note, id_entreprise, coalesce(trim(contenu_avis, $SPACES) != '', false) AS has_content,
    texts[1] AS contenu_avis, texts[2] AS inconvenient, texts[3] AS avantage, texts[4] AS date_texte
FROM cleaned
