-- The Ratcliff/Obershelp similarity of census and registry names (a) to catalogue names (b): take the
-- longest common substring, then do the same to its left and to its right. Pairs that share too few
-- letters to pass 0.75 are left out.
-- uses: clean_catalogue
WITH RECURSIVE sought AS (
    SELECT DISTINCT name.regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g').upper().translate('ÁÉÍÓÚÑ', 'AEIOUN') AS a
    FROM (SELECT desc_barrio_local AS name FROM premises UNION SELECT barrio_nombre FROM registry_prices)
),
pieces(a, b, x, y, matched) AS (
    SELECT a, b, a, b, 0::BIGINT
    FROM sought JOIN (SELECT DISTINCT name_norm AS b FROM clean_catalogue)
      ON 8 * len(list_filter(string_split(a, ''), lambda letter: contains(b, letter))) >= 3 * length(a || b)
    UNION ALL
    SELECT a, b,
           unnest([left(x, best.i - 1), substr(x, best.i + best.n)]),
           unnest([left(y, strpos(y, common) - 1), substr(y, strpos(y, common) + best.n)]),
           unnest([best.n, 0])
    FROM (
        SELECT *,
               list_max(flatten([
                   [{'n': n, 'earliest': -i, 'i': i} FOR n IN range(1, length(x) - i + 2)
                    IF contains(y, substr(x, i, n))]
                   FOR i IN range(1, length(x) + 1)])) AS best
        FROM pieces
    ), LATERAL (SELECT substr(x, best.i, best.n) AS common)
    WHERE best IS NOT NULL
)
SELECT a, b, if(a || b = '', 1, 2 * sum(matched) / length(a || b)) AS similarity FROM pieces GROUP BY a, b
