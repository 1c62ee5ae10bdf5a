"""Common table expressions (CTEs) shared by the queries' DuckDB reference SQL."""

EVENTS_CTE = """
complete AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL
)"""

SPLITS_CTE = f"""{EVENTS_CTE},
labelled AS (
    SELECT *,
        CASE row_number() OVER (
            PARTITION BY user_id ORDER BY rated_at DESC, item_id DESC, rating DESC NULLS LAST
        ) WHEN 1 THEN 'test' WHEN 2 THEN 'val' ELSE 'train' END AS split_name
    FROM complete
),
train AS (SELECT * FROM labelled WHERE split_name = 'train'),
held AS (SELECT * FROM labelled WHERE split_name <> 'train'),
popularity AS (
    SELECT item_id, count(*) AS item_pop, row_number() OVER (ORDER BY item_id) - 1 AS item_idx
    FROM train GROUP BY item_id
),
activity AS (
    SELECT user_id, count(*) AS user_act, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
    FROM train GROUP BY user_id
)"""

RATING_LINES_CTE = r"""
stripped AS (
    SELECT line_no, file_name, trim(raw_line, ' ' || chr(9) || chr(13)) AS line FROM rating_lines
),
rating_fields AS (
    SELECT *,
        try_cast(split_part(line, '::', 1) AS BIGINT) AS user_id,
        try_cast(split_part(line, '::', 2) AS BIGINT) AS item_id,
        try_cast(split_part(line, '::', 3) AS DOUBLE) AS rating,
        try_cast(split_part(line, '::', 4) AS BIGINT) AS rated_at,
        regexp_full_match(line, '[0-9]+::[0-9]+::([0-9]+(\.[0-9]+)?)?::[0-9]+')
            AND user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AS good
    FROM stripped WHERE line <> ''
)"""

CATALOG_LINES_CTE = """
decoded AS (
    SELECT line_no, trim(array_to_string(list_transform(
        regexp_extract_all(hex(raw_bytes), '..'), lambda pair: chr(('0x' || pair)::INT)
    ), ''), ' ' || chr(9) || chr(13)) AS line
    FROM movie_lines
),
catalog_fields AS (
    SELECT *, string_split(line, '::') AS fields,
        try_cast(fields[1] AS BIGINT) AS item_id,
        nullif(fields[2], '') AS title,
        nullif(fields[3], '') AS genres,
        len(fields) = 3 AND regexp_full_match(fields[1], '[0-9]+') AND item_id IS NOT NULL AS good
    FROM decoded WHERE line <> ''
)"""

GENRES_CTE = """
vocabulary AS (
    SELECT DISTINCT genre FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
),
ordered_genres AS (SELECT coalesce(list(genre ORDER BY genre), []) AS tokens FROM vocabulary)"""

GENRE_FLAGS_EXPR = """list_transform(
    (SELECT tokens FROM ordered_genres),
    lambda genre: coalesce(list_contains(string_split(genres, '|'), genre), false)::TINYINT
)"""

ENTRIES_CTE = """
entries AS (
    SELECT * FROM (
        SELECT list_id, recommender, user_id, shown_at, unnest(item_ids) AS item_id,
            generate_subscripts(item_ids, 1)::INT AS entry_no
        FROM ranked_lists
    ) WHERE item_id IS NOT NULL
)"""

VALIDATED_REQUESTS_CTE = """
filled AS (
    SELECT request_id, received_at, user_id, coalesce(k, 10) AS k,
        coalesce(n_candidates, 200) AS n_candidates, count(*) AS deliveries
    FROM requests GROUP BY ALL
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN k NOT BETWEEN 1 AND 50 THEN 'k' END,
        CASE WHEN n_candidates NOT BETWEEN 50 AND 500 THEN 'n_candidates' END
    ], lambda name: name IS NOT NULL) AS errors
    FROM filled
)"""

ALIGNED_FEATURES_CTE = """
feature_values AS (
    UNPIVOT (
        SELECT example_id,
            COLUMNS(* EXCLUDE (example_id, split_name, user_id, item_id, label))::DOUBLE
        FROM ranker_examples
    ) ON COLUMNS(* EXCLUDE example_id) INTO NAME feature_name VALUE amount
),
named_values AS (
    SELECT example_id, map(list(feature_name), list(amount)) AS amounts
    FROM feature_values GROUP BY example_id
),
aligned AS (
    SELECT example_id, list_transform(
        (SELECT list(feature_name ORDER BY slot) FROM ranker_features),
        lambda name: coalesce(amounts[name], 0)
    ) AS features
    FROM named_values
)"""

# Requires WITH RECURSIVE: traverses every tree from root to leaf for each example.
TREE_TRAVERSAL_CTE = f"""{ALIGNED_FEATURES_CTE},
walk(example_id, tree_no, node_no) AS (
    SELECT example_id, unnest((SELECT list(DISTINCT tree_no) FROM ranker_nodes)), 0::BIGINT
    FROM ranker_examples
    UNION ALL
    SELECT example_id, tree_no, if(features[slot + 1] <= threshold, left_no, right_no)
    FROM walk JOIN ranker_nodes USING (tree_no, node_no)
        JOIN ranker_features USING (feature_name) JOIN aligned USING (example_id)
    WHERE NOT is_leaf
),
reached AS (
    SELECT example_id, tree_no, leaf_value
    FROM walk JOIN ranker_nodes USING (tree_no, node_no) WHERE is_leaf
),
scored AS (
    SELECT example_id, split_name, user_id, item_id, label, sum(leaf_value) AS pred
    FROM reached JOIN ranker_examples USING (example_id) GROUP BY ALL
)"""
