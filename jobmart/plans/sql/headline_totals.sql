SELECT (SELECT count(DISTINCT id_offre) FROM f_offres) AS nb_offres,
    (SELECT count(DISTINCT id_avis) FROM f_avis) AS nb_avis,
    (SELECT count(*) FROM d_entreprise) AS nb_entreprises,
    (SELECT avg(note) FROM d_note) AS avg_note
