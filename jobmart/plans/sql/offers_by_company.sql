SELECT nom_entreprise, count(DISTINCT id_offre) AS nb_offres, rank() OVER (ORDER BY nb_offres DESC) AS rank
FROM f_offres LEFT JOIN d_entreprise USING (id_entreprise)
WHERE nom_entreprise IS DISTINCT FROM 'CONFIDENTIEL' GROUP BY nom_entreprise
