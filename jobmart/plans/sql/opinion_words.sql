-- One row per word in the pros and cons of each distinct review.
WITH words AS (
    SELECT id_avis, colonne, unnest(string_split(text, ' ')) AS mot
    FROM (SELECT DISTINCT * FROM reviews_wordcloud_text) UNPIVOT (text FOR colonne IN (avantage, inconvenient))
)
SELECT id_entreprise, colonne, mot
FROM words JOIN (SELECT DISTINCT id_avis, id_entreprise FROM f_avis) USING (id_avis) WHERE mot != ''
