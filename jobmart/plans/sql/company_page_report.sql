WITH selected AS (
    SELECT * FROM company_dimension_clean JOIN company_ratings USING (id_entreprise) WHERE etoiles = '⭐⭐⭐⭐'
)
SELECT 'entreprises' AS visual, NULL::VARCHAR AS label, count(*) AS n FROM selected
UNION ALL
SELECT 'categorie', categorie, count(*) FROM selected WHERE categorie != 'Inconnu' GROUP BY categorie
UNION ALL
SELECT 'offres', nom_entreprise, count(DISTINCT id_offre) FROM selected JOIN f_offres USING (id_entreprise)
WHERE nom_entreprise IS DISTINCT FROM 'CONFIDENTIEL' GROUP BY nom_entreprise
UNION ALL
SELECT colonne, mot, count(*) FROM selected JOIN opinion_words USING (id_entreprise) GROUP BY colonne, mot
QUALIFY row_number() OVER (PARTITION BY colonne ORDER BY count(*) DESC, mot) <= 50
