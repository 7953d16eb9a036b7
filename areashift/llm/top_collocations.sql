-- Each language's 2,000 strongest collocations of two to four words, in DuckDB's dialect.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
), places AS MATERIALIZED (
    SELECT lang, row_number() OVER () AS piece, unnest(words) AS word, unnest(range(len(words))) AS place FROM pieces
), suffixes AS (
    SELECT lang, [word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward] AS words
    FROM places
    WINDOW onward AS (PARTITION BY piece ORDER BY place)
), frequent AS MATERIALIZED (
    SELECT lang, words[: size] AS part, count(*) AS f
    FROM suffixes, range(1, 5) AS sizes(size)
    WHERE words[size] IS NOT NULL
    GROUP BY ALL
    HAVING f >= 30
), cuts AS (
    SELECT lang, part AS words, f AS a, unnest(range(1, len(part))) AS k FROM frequent
), scored AS (
    SELECT cuts.lang, words, a, head.f AS l, tail.f AS r, (2000000::HUGEINT * a // (head.f + tail.f))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.part = words[: k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.part = words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, words ORDER BY score, k) = 1
), inner_phrases AS (
    SELECT lang, part[place : place + size - 1] AS words, max(f) AS longer
    FROM frequent, range(1, 4) AS starts(place), range(2, 4) AS sizes(size)
    WHERE size < len(part) AND place + size - 1 <= len(part)
    GROUP BY ALL
), free AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, score
    FROM scored LEFT JOIN inner_phrases USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM free JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
