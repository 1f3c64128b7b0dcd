SELECT secteur, count(DISTINCT id_offre) AS nb_offres, nb_offres / sum(nb_offres) OVER () AS share,
    rank() OVER (ORDER BY nb_offres DESC) AS rank
FROM offer_labels GROUP BY secteur
