SELECT colonne, row_number() OVER (PARTITION BY colonne ORDER BY count(*) DESC, mot)::INT AS position, mot,
    count(*) AS n
FROM opinion_words GROUP BY colonne, mot QUALIFY position <= 50
