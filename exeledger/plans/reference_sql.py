"""Reference SQL for jobs whose answer plain SQL can state.

Written for DuckDB over the input tables registered as views under their own
names; the test suite runs each statement and compares it with the Spark job.
Jobs that need HTML parsing, PE header reading or a cursor over requests have
no statement here and are checked by other tests.
"""

BASE = "http://samples.mirror.example"

REFERENCE_SQL = {
    "label_conflicts": f"""
        SELECT id, path, malicious_type, path_label FROM (
          SELECT id, path, malicious_type,
                 CASE WHEN substr(substr(path, {len(BASE) + 1}), 2, 1) = '1'
                      THEN 'malicious' ELSE 'clean' END AS path_label
          FROM files_metadata WHERE starts_with(path, '{BASE}')) t
        WHERE malicious_type <> path_label""",
    "distinct_paths": f"""
        SELECT '{BASE}' || path AS url, count(*) AS tasks
        FROM task_queue WHERE path IS NOT NULL AND length(path) >= 2 GROUP BY path""",
    "known_paths": f"""
        SELECT u.url, f.id FROM
          (SELECT DISTINCT '{BASE}' || path AS url FROM task_queue
           WHERE path IS NOT NULL AND length(path) >= 2) u
        JOIN files_metadata f ON f.path = u.url""",
    "new_paths": f"""
        SELECT '{BASE}' || path AS url, count(*) AS tasks FROM task_queue
        WHERE path IS NOT NULL AND length(path) >= 2
          AND NOT EXISTS (SELECT 1 FROM files_metadata f WHERE f.path = '{BASE}' || task_queue.path)
        GROUP BY path""",
    "fetch_backlog": f"""
        SELECT '{BASE}' || path AS url, count(*) AS tasks, min(queued_at) AS first_queued_at
        FROM task_queue
        WHERE path IS NOT NULL AND length(path) >= 2
          AND NOT EXISTS (SELECT 1 FROM files_metadata f WHERE f.path = '{BASE}' || task_queue.path)
          AND NOT EXISTS (SELECT 1 FROM fetch_log l WHERE l.url = '{BASE}' || task_queue.path)
        GROUP BY path""",
    "unsafe_task_urls": r"""
        SELECT path, reason FROM (
          SELECT path, CASE
            WHEN substr(path, 1, 1) <> '/' THEN 'no_leading_slash'
            WHEN list_contains(string_split(path, '/'), '.') OR list_contains(string_split(path, '/'), '..')
              THEN 'dot_segment'
            WHEN regexp_matches(path, '[@\\\x00-\x20]') THEN 'bad_character'
          END AS reason
          FROM (SELECT DISTINCT path FROM task_queue WHERE path IS NOT NULL AND length(path) >= 2))
        WHERE reason IS NOT NULL""",
    "daily_queue_volume": """
        WITH t AS (SELECT CAST(timezone('UTC', queued_at) AS DATE) AS day, path FROM task_queue),
        per AS (SELECT day, path, count(*) AS n FROM t WHERE path IS NOT NULL GROUP BY day, path)
        SELECT d.day, d.lines, d.null_paths, coalesce(p.urls, 0) AS urls,
               coalesce(p.top_path_lines, 0) AS top_path_lines
        FROM (SELECT day, count(*) AS lines, count(*) FILTER (WHERE path IS NULL) AS null_paths
              FROM t GROUP BY day) d
        LEFT JOIN (SELECT day, count(*) AS urls, max(n) AS top_path_lines FROM per GROUP BY day) p
          ON p.day = d.day""",
    "retry_after_failure": """
        WITH a AS (SELECT url, fetched_at, fetch_id, coalesce(http_status = 200, false) AS ok,
                          row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS rn
                   FROM fetch_log),
        firsts AS (SELECT url, min(rn) FILTER (WHERE ok) AS first_ok_rn FROM a GROUP BY url)
        SELECT a1.url, f.first_ok_rn - 1 AS failures_before, a1.fetched_at AS first_attempt_at,
               s.fetched_at AS first_success_at
        FROM a a1 JOIN firsts f ON f.url = a1.url AND a1.rn = 1 AND NOT a1.ok AND f.first_ok_rn IS NOT NULL
        JOIN a s ON s.url = a1.url AND s.rn = f.first_ok_rn""",
    "catalog_class_summary": """
        SELECT malicious_type, architecture, count(*) AS files, sum(CAST(size AS BIGINT)) AS total_size,
               sum(CAST(number_of_imports AS BIGINT)) AS total_imports,
               sum(CAST(number_of_exports AS BIGINT)) AS total_exports,
               sum(CAST(size AS BIGINT)) / count(*) AS mean_size
        FROM files_metadata GROUP BY malicious_type, architecture""",
    "fetch_error_breakdown": """
        SELECT http_status, error, count(*) AS attempts, count(DISTINCT url) AS urls,
               min(fetched_at) AS first_at, max(fetched_at) AS last_at
        FROM fetch_log WHERE http_status IS DISTINCT FROM 200 GROUP BY http_status, error""",
    "hot_task_paths": """
        SELECT CAST(row_number() OVER (ORDER BY tasks DESC, path) AS INTEGER) AS rank, path, tasks FROM (
          SELECT path, count(*) AS tasks FROM task_queue WHERE path IS NOT NULL GROUP BY path
          ORDER BY tasks DESC, path LIMIT 10)""",
    "fetch_retry_hotspots": """
        SELECT CAST(row_number() OVER (ORDER BY attempts DESC, url) AS INTEGER) AS rank,
               url, attempts, failures, succeeded FROM (
          SELECT url, count(*) AS attempts,
                 count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failures,
                 bool_or(coalesce(http_status = 200, false)) AS succeeded
          FROM fetch_log GROUP BY url ORDER BY attempts DESC, url LIMIT 10)""",
    "download_filter": """
        SELECT url, fetch_id, coalesce(octet_length(content), 0) AS n_bytes FROM (
          SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM fetch_log) WHERE rn = 1 AND http_status = 200""",
    "identical_content_urls": """
        WITH l AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
          FROM fetch_log) WHERE rn = 1 AND http_status = 200 AND octet_length(content) > 0)
        SELECT min(url) AS first_url, count(*) AS n_urls, any_value(octet_length(content)) AS n_bytes
        FROM l GROUP BY content HAVING count(*) >= 2""",
    "class_quota": r"""
        WITH r AS (SELECT request_id, any_value(body) AS body FROM path_requests GROUP BY request_id),
        v AS (SELECT request_id,
                CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                      AND json_exists(body, '$.n')
                      AND regexp_full_match(coalesce(body ->> '$.n', ''), '[0-9]+')
                      AND json_type(body, '$.n') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                      AND TRY_CAST(body ->> '$.n' AS BIGINT) IS NOT NULL
                     THEN CAST(body ->> '$.n' AS BIGINT) END AS n
              FROM r)
        SELECT request_id, n, CAST(ceil(n / 2) AS BIGINT) AS quota, n IS NOT NULL AS valid FROM v""",
    "request_validity_audit": r"""
        WITH r AS (SELECT request_id, any_value(body) AS body FROM path_requests GROUP BY request_id)
        SELECT reason, count(*) AS requests FROM (
          SELECT CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
            WHEN NOT json_exists(body, '$.n') THEN 'no_n'
            WHEN NOT (regexp_full_match(coalesce(body ->> '$.n', ''), '[0-9]+')
                      AND json_type(body, '$.n') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                      AND TRY_CAST(body ->> '$.n' AS BIGINT) IS NOT NULL) THEN 'bad_n'
            ELSE 'valid' END AS reason FROM r) GROUP BY reason""",
    "manifest_filter": r"""
        SELECT manifest_id, file_name,
               coalesce(regexp_full_match(regexp_extract(file_name, '([^/]*)$', 1), '.+\.txt'), false) AS accepted
        FROM manifests""",
    "manifest_count": r"""
        SELECT manifest_id,
               CAST(length(body) - length(replace(body, chr(10), '')) +
                    CASE WHEN length(body) > 0 AND NOT ends_with(body, chr(10)) THEN 1 ELSE 0 END AS BIGINT)
                 AS line_count
        FROM manifests WHERE regexp_full_match(regexp_extract(file_name, '([^/]*)$', 1), '.+\.txt')""",
    "queue_manifest_tasks": r"""
        WITH m AS (
          SELECT manifest_id, replace(regexp_replace(body, '^' || chr(65279), ''), chr(13) || chr(10), chr(10)) AS t
          FROM manifests WHERE regexp_full_match(regexp_extract(file_name, '([^/]*)$', 1), '.+\.txt')),
        parts AS (
          SELECT manifest_id, t, unnest(string_split(t, chr(10))) AS path,
                 generate_subscripts(string_split(t, chr(10)), 1) AS line_no
          FROM m WHERE length(t) > 0)
        SELECT manifest_id, CAST(line_no AS BIGINT) AS line_no, path FROM parts
        WHERE NOT regexp_full_match(path, '[ \t\n\x0B\f\r]*')
          AND NOT (ends_with(t, chr(10)) AND line_no = len(string_split(t, chr(10))))""",
    "manifest_duplicate_uploads": """
        SELECT min(manifest_id) AS first_manifest_id, count(*) AS uploads,
               min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at
        FROM manifests GROUP BY body HAVING count(*) >= 2""",
    "queue_lateness": r"""
        WITH g AS (SELECT queue_file, min(queued_at) AS first_queued, count(*) AS lines
                   FROM task_queue GROUP BY queue_file),
        n AS (SELECT *, try_strptime(regexp_extract(queue_file,
                 '^path_list_(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})_[A-Za-z0-9]{5}\.csv$', 1) || ' +0000',
                 '%Y-%m-%d-%H-%M-%S %z') AS named_at FROM g)
        SELECT queue_file, named_at, first_queued,
               CAST(floor(epoch_us(first_queued) / 1000000 - epoch_us(named_at) / 1000000) AS BIGINT) AS lag_seconds,
               lines
        FROM n WHERE named_at IS NOT NULL AND epoch_us(first_queued) - epoch_us(named_at) > 86400000000""",
    "file_type": """
        SELECT path, upper(right(path, 3)) AS type, upper(right(path, 3)) IN ('DLL', 'EXE') AS allowed
        FROM (SELECT DISTINCT path FROM task_queue WHERE path IS NOT NULL)""",
    "malicious_label": """
        SELECT path, CASE WHEN substr(path, 2, 1) = '1' THEN 'malicious' ELSE 'clean' END AS malicious_type
        FROM (SELECT DISTINCT path FROM task_queue WHERE path IS NOT NULL AND length(path) >= 2)""",
    "catalog_create": """
        SELECT id, path, size, type, architecture, number_of_imports, number_of_exports, malicious_type
        FROM files_metadata""",
    "manifest_catalog_coverage": rf"""
        WITH acc AS (SELECT manifest_id, body FROM manifests
                     WHERE regexp_full_match(regexp_extract(file_name, '([^/]*)$', 1), '.+\.txt')),
        m AS (SELECT manifest_id, replace(regexp_replace(body, '^' || chr(65279), ''), chr(13) || chr(10), chr(10)) AS t
              FROM acc),
        parts AS (SELECT manifest_id, t, unnest(string_split(t, chr(10))) AS path,
                         generate_subscripts(string_split(t, chr(10)), 1) AS line_no
                  FROM m WHERE length(t) > 0),
        q AS (SELECT manifest_id, '{BASE}' || path AS url FROM parts
              WHERE NOT regexp_full_match(path, '[ \t\n\x0B\f\r]*')
                AND NOT (ends_with(t, chr(10)) AND line_no = len(string_split(t, chr(10))))),
        s AS (SELECT manifest_id, count(*) AS lines, count(DISTINCT url) AS urls,
                     count(DISTINCT CASE WHEN url IN (SELECT path FROM files_metadata) THEN url END) AS known
              FROM q GROUP BY manifest_id)
        SELECT a.manifest_id, coalesce(lines, 0) AS lines, coalesce(urls, 0) AS urls,
               coalesce(known, 0) AS known, coalesce(urls, 0) - coalesce(known, 0) AS unknown
        FROM acc a LEFT JOIN s ON s.manifest_id = a.manifest_id""",
    "stale_catalog_rows": """
        SELECT f.id, f.path, l.http_status, l.error, l.fetched_at FROM files_metadata f JOIN (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                         FROM fetch_log) WHERE rn = 1 AND http_status IS DISTINCT FROM 200) l ON l.url = f.path""",
    "task_full_urls": f"""
        SELECT path, '{BASE}' || path AS url FROM (SELECT DISTINCT path FROM task_queue WHERE path IS NOT NULL)""",
    "index_fetch": """
        SELECT listing, url, page_id, http_status, http_status = 200 AND html IS NOT NULL AS usable,
               CASE WHEN http_status = 200 THEN html END AS html
        FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
              FROM index_pages) WHERE rn = 1""",
    "manifest_scan": r"""
        WITH m AS (
          SELECT manifest_id, replace(regexp_replace(body, '^' || chr(65279), ''), chr(13) || chr(10), chr(10)) AS t
          FROM manifests WHERE regexp_full_match(regexp_extract(file_name, '([^/]*)$', 1), '.+\.txt')),
        parts AS (
          SELECT manifest_id, t, unnest(string_split(t, chr(10))) AS line,
                 generate_subscripts(string_split(t, chr(10)), 1) AS line_no
          FROM m WHERE length(t) > 0)
        SELECT manifest_id, CAST(line_no AS BIGINT) AS line_no, line FROM parts
        WHERE NOT (ends_with(t, chr(10)) AND line_no = len(string_split(t, chr(10))))""",
    "download_wait": f"""
        WITH t AS (SELECT DISTINCT '{BASE}' || path AS url, queued_at FROM task_queue WHERE length(path) >= 2),
        a AS (SELECT url, queued_at, (SELECT min(fetched_at) FROM fetch_log f
                                      WHERE f.url = t.url AND f.fetched_at >= t.queued_at) AS attempted_at FROM t),
        w AS (SELECT CAST(timezone('UTC', queued_at) AS DATE) AS day,
                     (epoch_us(attempted_at) - epoch_us(queued_at)) / 1000000 AS wait FROM a)
        SELECT day, count(*) AS tasks, count(wait) AS attempted, quantile_disc(wait, 0.5) AS median_wait,
               max(wait) AS longest_wait
        FROM w GROUP BY day""",
}
