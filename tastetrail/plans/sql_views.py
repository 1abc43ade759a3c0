"""Common table expressions shared by the DuckDB versions of the queries.

Each rule is implemented as directly as possible, using regular expressions, unpartitioned windows
and cross joins, so the SQL is independent of the optimizations that the Spark code needs at scale.
"""

PARSED_LOG = r"""
fields AS (
    SELECT raw_line, log_file,
           regexp_extract(raw_line, '(?s)^(.*) - -', 1) AS host,
           regexp_extract(raw_line, '(?s)^.* - - \[(.*)\]', 1) AS ts_text,
           regexp_extract(raw_line, '"([^"]*)"[^"]*$', 1) AS request,
           string_split(raw_line, ' ') AS tokens
    FROM access_log
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(tokens[-2], '[+-]?[0-9]+') THEN TRY_CAST(tokens[-2] AS INT) END AS status,
           CASE WHEN regexp_full_match(tokens[-1], '[+-]?[0-9]+') THEN TRY_CAST(tokens[-1] AS BIGINT) END AS bytes,
           CASE WHEN regexp_matches(ts_text, '^\d\d/[A-Z][a-z]{2}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND substr(ts_text, 8, 4) <> '0000'
                THEN try_strptime(left(ts_text, 20), '%d/%b/%Y:%H:%M:%S') END AS time
    FROM fields
)"""

GROUP_REQUESTS = f"""{PARSED_LOG},
grouped AS (
    SELECT grp, array_to_string(string_split(host, '.')[-n_labels:], '.') AS domain, time::DATE AS log_date, parsed.*
    FROM parsed JOIN host_groups ON ends_with(host, rank_suffix)
)"""

RANKED_HOSTS = f"""{GROUP_REQUESTS},
ranked AS (
    SELECT grp, host, domain, count(*) AS requests,
           row_number() OVER (PARTITION BY grp ORDER BY count(*) DESC, host) AS pos
    FROM grouped GROUP BY grp, host, domain
)"""

HOST_SHARES = f"""{RANKED_HOSTS},
slices AS (
    SELECT grp, pos::INT AS pos, host, domain, requests FROM ranked WHERE pos <= 9
    UNION ALL
    SELECT grp, 10, NULL, 'Others', coalesce(sum(requests) FILTER (pos > 9), 0)::BIGINT
    FROM host_groups LEFT JOIN ranked USING (grp) GROUP BY grp
),
shares AS (SELECT *, 100 * requests / nullif(sum(requests) OVER (PARTITION BY grp), 0) AS pct FROM slices)"""

GROUP_TOTALS = """
totals AS (
    SELECT grp, (SELECT count(*) FROM parsed WHERE ends_with(host, count_suffix)) AS requests FROM host_groups
)"""

LEADER_GRID = """
traffic AS (
    SELECT grp, domain, parsed.host, time, day(time)::INT AS day, hour(time)::INT AS hour
    FROM parsed JOIN ranked ON pos = 1 AND ends_with(parsed.host, domain)
),
active_days AS (
    SELECT grp, domain, unnest(range(min(day), max(day) + 1))::INT AS day FROM traffic GROUP BY grp, domain
),
cells AS (SELECT *, unnest(range(24))::INT AS hour FROM active_days),
grid AS (
    SELECT grp, day, hour, domain, count(time) AS requests
    FROM cells LEFT JOIN traffic USING (grp, domain, day, hour) GROUP BY ALL
)"""

CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'

IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
IS_LIKED = "isfinite(rating) AND rating >= 4"
IS_VALID_TIMESTAMP = "ts BETWEEN 0 AND 253402300799"
UTC_DATE = f"DATE '1970-01-01' + if({IS_VALID_TIMESTAMP}, ts // 86400, NULL)::INT"

SPLITS = """
percents AS (SELECT unnest([50, 65, 80]) AS train_pct),
positions AS (SELECT *, rank() OVER (ORDER BY ts NULLS FIRST) - 1 AS earlier, count(*) OVER () AS n FROM ratings),
sides AS (
    SELECT user_id, item_id, rating, ts, train_pct,
           if(100 * earlier <= train_pct * greatest(1, n - 1), 'train', 'test') AS side
    FROM positions, percents
)"""

GENRES = """
genres AS (SELECT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)"""

STORED_MODEL = """
users AS (SELECT user_id, features::DOUBLE[] AS u FROM user_vectors),
items AS (SELECT item_id, features::DOUBLE[] AS v FROM movie_vectors)"""

STORED_SEGMENTS = """
assigned AS (
    SELECT user_id, features::DOUBLE[] AS x, cluster_id,
           list_sum([(features[i]::DOUBLE - center[i]) ** 2 FOR i IN range(1, len(features) + 1)]) AS sq_distance
    FROM user_vectors, segment_centers
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sq_distance, cluster_id) = 1
),
sizes AS (
    SELECT cluster_id, count(user_id) AS n_users,
           row_number() OVER (ORDER BY count(user_id) DESC, cluster_id)::INT AS pos
    FROM segment_centers LEFT JOIN assigned USING (cluster_id) GROUP BY cluster_id
),
members AS (SELECT user_id, cluster_id FROM assigned JOIN sizes USING (cluster_id) WHERE pos = 1)"""
