SELECT *, min(date_ingestion) OVER (PARTITION BY id_offre) AS first_ingestion
FROM f_offres QUALIFY row_number() OVER (PARTITION BY id_offre ORDER BY date_ingestion DESC) = 1
