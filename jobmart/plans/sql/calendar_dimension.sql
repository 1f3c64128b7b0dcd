SELECT date_jour, year(date_jour)::INT AS annee, quarter(date_jour)::INT AS trimestre, mois AS mois_nombre,
    day(date_jour)::INT AS jour, strftime(date_jour, '%Y%m%d')::INT AS date_nombre, mois_nom,
    mois_nom[:3] || ' ' || annee AS mois_calendrier, 'T' || trimestre || ' ' || annee AS trimestre_calendrier,
    isodow(date_jour)::INT - 1 AS jour_semaine,
    ['lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi', 'dimanche'][isodow(date_jour)] AS nom_jour_semaine,
    date_trunc('week', date_jour)::DATE + 6 AS fin_semaine,
    (SELECT count(DISTINCT id_offre) FROM offer_days WHERE posted = date_jour) AS nb_offres
FROM calendar_days JOIN french_months ON mois = month(date_jour)
