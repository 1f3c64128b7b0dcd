WITH offers AS (
    SELECT posted, type_poste, id_offre, make_timestamp(epoch_us(min(date_ingestion)))::DATE AS first_seen
    FROM offer_days LEFT JOIN d_type_poste USING (id_type_poste) WHERE posted IS NOT NULL GROUP BY ALL
)
SELECT posted AS jour, type_poste, count(*) AS nb_offres, count(*) FILTER (first_seen - posted > 30) AS nb_late
FROM offers GROUP BY posted, type_poste
