WITH levels AS (
    SELECT unnest(['Confirmé', 'Manager', 'Premier emploi', 'Stagiaire']) AS type_poste
), pie AS (
    SELECT type_poste, secteur, count(DISTINCT id_offre) AS n, sum(n) OVER (PARTITION BY type_poste)::BIGINT AS base
    FROM levels JOIN offer_labels USING (type_poste) GROUP BY type_poste, secteur
)
SELECT type_poste, 'kpi' AS visual, NULL::VARCHAR AS secteur,
    count(DISTINCT id_offre) FILTER (annee = 2021) AS nb_offres, count(DISTINCT id_offre) FILTER (annee = 2020) AS base,
    (nb_offres - base) / nullif(base, 0) AS ratio
FROM levels LEFT JOIN offer_labels USING (type_poste) GROUP BY type_poste
UNION ALL
SELECT type_poste, 'secteur', secteur, n, base, n / base FROM pie
