WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), phrases AS (
    SELECT lang, size, unnest([array_to_string(words[place : place + size - 1], ' ')
                               FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4]) AS size FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS f FROM phrases GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, f AS a FROM counts WHERE size > 1 AND f >= 30
), cuts AS (
    SELECT *, unnest(range(1, size)) AS cut
    FROM candidates shorter
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = shorter.lang AND longer.size > shorter.size AND 100 * longer.a >= 80 * shorter.a
          AND contains(' ' || longer.phrase || ' ', ' ' || shorter.phrase || ' '))
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[1 : cut], ' ')
    JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[cut + 1 : cuts.size], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
