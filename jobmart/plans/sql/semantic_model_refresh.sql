WITH relationships(relationship, dimension) AS (
    VALUES ('f_avis.id_entreprise', 'company'), ('f_avis.id_note', 'note'), ('f_avis.date_publication', 'day'),
        ('f_offres.id_entreprise', 'company'), ('f_offres.id_ville', 'city'), ('f_offres.id_type_poste', 'level'),
        ('f_offres.date_posted', 'day'), ('d_entreprise.id_secteur', 'sector')
), members(dimension, id) AS (
    SELECT 'day', date_jour::VARCHAR FROM calendar_days
    UNION ALL SELECT 'company', id_entreprise FROM company_dimension_clean
    UNION ALL SELECT 'note', id_note FROM d_note
    UNION ALL SELECT 'city', id_ville FROM d_ville
    UNION ALL SELECT 'level', id_type_poste FROM d_type_poste
    UNION ALL SELECT 'sector', id_secteur FROM sector_default_member
), uses(relationship, id) AS (
    SELECT 'f_avis.' || unnest(['id_entreprise', 'id_note', 'date_publication']),
        unnest([id_entreprise::VARCHAR, id_note::VARCHAR, date_publication::VARCHAR]) FROM reviews_clean
    UNION ALL SELECT 'f_offres.' || unnest(['id_entreprise', 'id_ville', 'id_type_poste', 'date_posted']),
        unnest([id_entreprise::VARCHAR, id_ville::VARCHAR, id_type_poste::VARCHAR, date_posted::VARCHAR])
        FROM offers_clean
    UNION ALL SELECT 'd_entreprise.id_secteur', id_secteur FROM company_dimension_clean
), offered AS (
    SELECT relationship, id FROM relationships JOIN members USING (dimension)
)
SELECT relationship,
    (SELECT count(*) FROM uses WHERE relationship = r.relationship) AS n_rows,
    (SELECT count(*) FROM uses WHERE relationship = r.relationship AND id IS NULL) AS n_null,
    (SELECT count(id) FROM uses ANTI JOIN offered USING (relationship, id)
        WHERE relationship = r.relationship) AS n_unmatched,
    (SELECT count(*) FROM offered ANTI JOIN uses USING (relationship, id)
        WHERE relationship = r.relationship) AS n_unused
FROM relationships r
