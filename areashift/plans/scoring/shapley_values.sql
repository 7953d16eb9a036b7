-- A set of features is a number from 0 to 63 with one bit per feature.
-- uses: scoring_inputs
WITH inputs AS (
    SELECT area_id, [count_end, annual_growth, pct_under_30, income_mean, income_change, centrality] AS own
    FROM scoring_inputs
),
sets AS (
    SELECT *, unnest(range(64)) AS members,
           (SELECT list(own ORDER BY area_id)[:50] FROM inputs) AS background
    FROM inputs
),
worths AS (
    SELECT area_id, own, members,
           avg(1 / (1 + exp(7 - list_dot_product(
               [0.002, 6, 0.03, 0.08, 0.4, 1]::DOUBLE[],
               [if(members & (1 << (i - 1)) > 0, own[i], other[i]) FOR i IN range(1, 7)])))) AS worth
    FROM (SELECT area_id, own, members, unnest(background) AS other FROM sets)
    GROUP BY ALL
),
joinings AS (SELECT *, unnest(range(1, 7)) AS i FROM worths)
SELECT before.area_id,
       ['count_end', 'annual_growth', 'pct_under_30', 'income_mean', 'income_change', 'centrality'][i] AS feature,
       before.own[i] AS feature_value,
       sum((after.worth - before.worth) * factorial(bit_count(before.members))
           * factorial(5 - bit_count(before.members)) / 720) AS contribution,
       max(before.worth) FILTER (before.members = 0) AS base_value
FROM joinings AS before
JOIN worths AS after ON after.area_id = before.area_id AND after.members = before.members + (1 << (i - 1))
WHERE before.members & (1 << (i - 1)) = 0
GROUP BY ALL
