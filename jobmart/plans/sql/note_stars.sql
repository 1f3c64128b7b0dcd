SELECT id_note, note, round_even(note, 0) AS arrondi_note,
    CASE WHEN arrondi_note = 0 THEN '⭐' WHEN arrondi_note BETWEEN 1
        AND 5 THEN repeat('⭐', arrondi_note::INT) END AS etoile,
    row_number() OVER (ORDER BY arrondi_note, id_note) AS position
FROM d_note
