WITH offers AS (
    SELECT row_number() OVER () AS delivery, id_offre, ville, type_poste, annee::VARCHAR AS annee, mois_nom
    FROM offer_labels LEFT JOIN city_dimension_clean USING (id_ville) LEFT JOIN french_months ON mois = month(jour)
), shown AS MATERIALIZED (
    SELECT * FROM (
        SELECT delivery, id_offre, unnest(['total', 'ville', 'type_poste', 'annee', 'mois']) AS visual,
            unnest([NULL, ville, type_poste, annee, mois_nom]) AS label
        FROM offers
    ) WHERE visual != 'type_poste' OR label IS DISTINCT FROM 'Non pertinent'
), names AS (
    SELECT DISTINCT nom_entreprise AS name FROM company_dimension_clean JOIN f_offres USING (id_entreprise)
    WHERE nom_entreprise IS DISTINCT FROM 'CONFIDENTIEL'
), clicks AS (
    SELECT 'categorie' AS click_visual, categorie AS click_label, *
    FROM company_dimension_clean WHERE categorie != 'Inconnu'
    UNION ALL
    SELECT 'offres', name, company.*
    FROM company_dimension_clean company JOIN names ON name IS NOT DISTINCT FROM nom_entreprise
)
SELECT 'offres' AS page, click.visual AS click_visual, click.label AS click_label, other.visual, other.label,
    count(DISTINCT click.id_offre) AS n
FROM shown click JOIN shown other USING (delivery) WHERE click.visual NOT IN ('total', other.visual) GROUP BY ALL
UNION ALL
SELECT 'entreprise', click_visual, click_label, 'entreprises', NULL, count(*) FROM clicks GROUP BY 2, 3
UNION ALL
SELECT 'entreprise', click_visual, click_label, 'categorie', categorie, count(*) FROM clicks
WHERE click_visual = 'offres' AND categorie != 'Inconnu' GROUP BY 2, 3, 5
UNION ALL
SELECT 'entreprise', click_visual, click_label, 'offres', nom_entreprise, count(DISTINCT id_offre)
FROM clicks JOIN f_offres USING (id_entreprise)
WHERE click_visual = 'categorie' AND nom_entreprise IS DISTINCT FROM 'CONFIDENTIEL' GROUP BY 2, 3, 5
UNION ALL
SELECT 'entreprise', click_visual, click_label, colonne, mot, count(*)
FROM clicks JOIN opinion_words USING (id_entreprise) GROUP BY 2, 3, 4, 5
QUALIFY row_number() OVER (PARTITION BY click_visual, click_label, colonne ORDER BY count(*) DESC, mot) <= 50
