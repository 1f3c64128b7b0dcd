SELECT categorie, count(*) AS nb_entreprises, count(*) / sum(count(*)) OVER () AS share,
    rank() OVER (ORDER BY count(*) DESC) AS rank
FROM company_dimension_clean WHERE categorie != 'Inconnu' GROUP BY categorie
