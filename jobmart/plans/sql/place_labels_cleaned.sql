-- Every place label in the lake with its city and country.
WITH towns AS (
    SELECT *,
        regexp_replace(regexp_replace(trim(split_part(city_part, ',', 1)), ' \d\d?$', ''), '(?i) area$', '') AS town,
        regexp_full_match(town, '\d{5}') AS postal,
        len(list_filter([coalesce(label, ''), town], lambda text:
            regexp_matches(lower(trim(text, $SPACES)), '^$|employ|^de |^entre |^plus de')
        )) > 0 OR (postal AND town NOT IN ('75009', '69230')) AS is_unknown
    FROM place_labels_split
)
SELECT label,
    CASE WHEN is_unknown THEN 'Inconnu' WHEN town = '75009' THEN 'Paris'
         WHEN town = '69230' THEN 'Saint-Genis-Laval' ELSE town END AS ville,
    CASE WHEN is_unknown THEN 'Inconnu' WHEN postal THEN 'France'
         ELSE coalesce(detected, nullif(country_part, ''), 'France') END AS pays
FROM towns
