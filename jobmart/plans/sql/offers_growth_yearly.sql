WITH counts AS (
    SELECT year(jour)::INT AS annee, count(DISTINCT id_offre) AS n FROM offer_days WHERE jour IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT annee + 1 AS annee, n AS nb_offres_prec FROM counts WHERE annee < 2099
)
SELECT annee, coalesce(n, 0) AS nb_offres, nb_offres_prec, (nb_offres - nb_offres_prec) / nb_offres_prec AS croissance,
    round(100 * (nb_offres - nb_offres_prec) / nb_offres_prec)::BIGINT || ' %' AS croissance_texte
FROM counts FULL JOIN earlier USING (annee)
