WITH ledger AS (
    SELECT *, string_split(valeur, '/')[-1] AS file_name FROM metadata_technique
), landings AS (
    SELECT target.file_name, count(*) AS landings, count(DISTINCT target.valeur) AS paths,
        max(try_strptime(moment.valeur, '%Y-%m-%d %H:%M:%S')) AS last_ingestion
    FROM ledger target LEFT JOIN ledger moment ON moment.object_id = target.object_id
        AND moment.colonne = 'date_ingestion'
        AND regexp_full_match(moment.valeur, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    WHERE target.colonne = 'fichier_cible' GROUP BY ALL
), names AS (
    SELECT file_name FROM web_files UNION SELECT file_name
    FROM ledger WHERE colonne IN ('fichier_source', 'fichier_cible')
)
SELECT file_name,
    CASE WHEN file_name NOT IN (SELECT file_name FROM web_files) THEN 'gone'
         WHEN landings > paths THEN 'repeated'
         WHEN landings > 0 THEN 'landed'
         WHEN file_name IN (SELECT file_name FROM ledger WHERE colonne = 'fichier_source') THEN 'interrupted'
         WHEN regexp_matches(file_name, '(?s)(INFO-EMP|INFO-SOC|AVIS-SOC).*\.html$') THEN 'pending'
         ELSE 'ignored' END AS status,
    coalesce(landings, 0) AS n_landings, last_ingestion
FROM names LEFT JOIN landings USING (file_name)
