WITH reduced AS (
    SELECT id_avis, list_transform([avantage, inconvenient], lambda text:
        if(text IN ('null', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '<NA>', 'NaN', 'nan', 'None'), '', coalesce(text, ''))
        .lower().replace('il y a', ' ').replace('l''', ' ').regexp_replace('[[:punct:]\p{Nd}]', '', 'g')
        .string_split(' ').list_filter(lambda word: NOT list_contains(unwanted, word)).list_aggregate('string_agg', ' ')
    ) AS texts
    FROM reviews_clean,
        (SELECT list_concat(list(mot), ['', 'telques', 'telque', 'assez', 'être', 'chez']) AS unwanted FROM stop_words)
)
SELECT id_avis, coalesce(texts[1], '') AS avantage, coalesce(texts[2], '') AS inconvenient FROM reduced
