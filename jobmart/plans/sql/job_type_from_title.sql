WITH types AS (
    SELECT id_offre, array_to_string(string_split(libelle_emploi, ' ')[:2], ' ') AS type_poste
    FROM offers_clean WHERE libelle_emploi IS NOT NULL
)
SELECT row_number() OVER (ORDER BY min(id_offre), type_poste) AS id_type_poste, type_poste,
    count(DISTINCT id_offre) AS nb_offres
FROM types GROUP BY type_poste
