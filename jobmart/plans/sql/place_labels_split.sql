-- Every place label in the lake with its city part, country part and detected country.
WITH labels AS (
    SELECT ville AS label FROM d_ville UNION SELECT ville FROM eav_pivot_wide
), tidy AS (
    SELECT label, trim(regexp_replace(
        regexp_replace(trim(coalesce(label, ''), $SPACES), '(?s)^"(.*)"$', '\1'), '[\t-\r\x85\pZ]+', ' ', 'g'
    )) AS place, regexp_extract(place, '\(([^)]+)\)$', 1) AS bracketed
    FROM labels
), parts AS (
    SELECT label,
        trim(if(bracketed != '', left(place, -length(bracketed) - 2), split_part(place, ',', 1))) AS city_part,
        trim(if(bracketed != '', bracketed, regexp_extract(place, ',(.*)', 1))) AS country_part,
        strip_accents(lower(country_part)) AS folded
    FROM tidy
)
SELECT label, city_part, country_part, coalesce(
    CASE WHEN regexp_matches(folded, 'etats[- ]?unis') THEN 'États-Unis'
         WHEN regexp_matches(folded, 'royaume-uni|angleterre|uk') THEN 'Royaume-Uni' END,
    list_filter(
        ['Allemagne', 'Suisse', 'Suède', 'Italie', 'Canada', 'Maroc', 'Pologne', 'Russie', 'Hong Kong', 'Chine',
         'Luxembourg', 'Belgique', 'Espagne', 'Irlande'],
        lambda country: contains(folded, strip_accents(lower(country)))
    )[1],
    CASE WHEN folded IN ('us', 'usa', 'u.s.', 'u.s') THEN 'États-Unis'
         WHEN regexp_matches(folded, 'fr|auvergne|rhone|provence|aquitaine|hauts-de-seine') THEN 'France' END
) AS detected
FROM parts
