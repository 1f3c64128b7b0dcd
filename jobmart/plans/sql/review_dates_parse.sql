WITH texts AS (
    SELECT DISTINCT id_avis, lower(date_texte) AS text FROM review_texts_cleaned
), spellings AS (
    SELECT mois, mois_nom AS spelling FROM french_months
    UNION ALL
    VALUES (1, 'janv'), (2, 'févr'), (4, 'avr'), (7, 'juil'), (9, 'sept'), (10, 'oct'), (11, 'nov'), (12, 'déc')
), readings AS (
    SELECT id_avis, text,
        CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d($|t| )') THEN 'iso'
             WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN 'numeric'
             WHEN regexp_full_match(text, '[a-z]{3} \d\d? \d{4}') THEN 'english'
             WHEN mois IS NOT NULL THEN 'french' END AS shape,
        CASE shape WHEN 'iso' THEN try_strptime(text[:10], '%Y-%m-%d')
                   WHEN 'numeric' THEN coalesce(try_strptime(text, '%m/%d/%Y'), try_strptime(text, '%d/%m/%Y'))
                   WHEN 'english' THEN try_strptime(text, '%b %d %Y')
                   WHEN 'french' THEN try_strptime(regexp_replace(text, ' .* ', '/' || mois || '/'), '%d/%m/%Y')
        END AS moment
    FROM texts LEFT JOIN spellings ON spelling = regexp_extract(text, '^\d\d? ([^ .]+)\.? \d{4}$', 1)
)
SELECT id_avis, CASE WHEN year(moment) > 0 THEN moment::DATE END AS jour,
    CASE WHEN text IS NULL THEN 'missing' WHEN jour IS NULL THEN 'unreadable' ELSE shape END AS form
FROM readings
