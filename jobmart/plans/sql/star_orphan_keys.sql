WITH orphans(relationship, missing_id, id) AS (
    SELECT 'f_offres.id_entreprise', id_entreprise, id_offre FROM f_offres ANTI JOIN d_entreprise USING (id_entreprise)
    UNION ALL SELECT 'f_offres.id_ville', id_ville, id_offre FROM f_offres ANTI JOIN d_ville USING (id_ville)
    UNION ALL SELECT 'f_offres.id_type_poste', id_type_poste, id_offre
    FROM f_offres ANTI JOIN d_type_poste USING (id_type_poste)
    UNION ALL SELECT 'f_avis.id_entreprise', id_entreprise, id_avis
    FROM f_avis ANTI JOIN d_entreprise USING (id_entreprise)
    UNION ALL SELECT 'f_avis.id_note', id_note, id_avis FROM f_avis ANTI JOIN d_note USING (id_note)
)
SELECT relationship, missing_id, count(*) AS n_rows, count(DISTINCT id) AS n_facts, min(id) AS first_fact_id
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
