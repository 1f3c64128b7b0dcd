SELECT id_entreprise, colonne,
    row_number() OVER (PARTITION BY id_entreprise, colonne ORDER BY count(*) DESC, mot)::INT AS position, mot,
    count(*) AS n
FROM opinion_words WHERE id_entreprise IS NOT NULL GROUP BY id_entreprise, colonne, mot QUALIFY position <= 50
