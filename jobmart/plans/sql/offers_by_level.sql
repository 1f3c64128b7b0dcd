SELECT type_poste, count(DISTINCT id_offre) AS nb_offres, nb_offres / max(nb_offres) OVER () AS share_of_first,
    rank() OVER (ORDER BY nb_offres DESC) AS rank
FROM offer_labels WHERE type_poste IS DISTINCT FROM 'Non pertinent' GROUP BY type_poste
