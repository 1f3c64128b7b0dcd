WITH counts AS (
    SELECT [secteur] AS sector, annee, month(jour)::INT AS mois, count(DISTINCT id_offre) AS n
    FROM offer_labels WHERE jour IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT sector, annee + 1 AS annee, mois, n AS nb_offres_prec FROM counts WHERE annee < 2099
)
SELECT sector[1] AS secteur, annee, mois, coalesce(n, 0) AS nb_offres, nb_offres_prec,
    (nb_offres - nb_offres_prec) / nb_offres_prec AS croissance
FROM counts FULL JOIN earlier USING (sector, annee, mois)
