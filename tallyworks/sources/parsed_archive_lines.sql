-- Every archive line with its main fields, and a reason if it is malformed.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                   THEN line_text END::JSON AS doc
    FROM archive_lines
)
SELECT line_id, file_name, line_text, doc,
       CASE WHEN json_type(doc, '$.id') = 'VARCHAR'
                 AND regexp_full_match(doc ->> '$.id', '\d{1,18}')
            THEN try_cast(doc ->> '$.id' AS BIGINT) END AS event_id,
       CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS event_type,
       CASE WHEN json_type(doc, '$.actor.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.actor.id' AS BIGINT) END AS actor_id,
       CASE WHEN json_type(doc, '$.actor.login') = 'VARCHAR'
            THEN doc ->> '$.actor.login' END AS login,
       CASE WHEN json_type(doc, '$.repo.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.repo.id' AS BIGINT) END AS repo_id,
       CASE WHEN json_type(doc, '$.repo.name') = 'VARCHAR'
            THEN doc ->> '$.repo.name' END AS repo_name,
       CASE WHEN regexp_full_match(doc ->> '$.created_at',
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN try_cast(left(doc ->> '$.created_at', 19) AS TIMESTAMP) END AS created_at,
       CASE WHEN json_type(doc, '$.payload.commits') = 'ARRAY'
            THEN json_array_length(doc, '$.payload.commits')::INTEGER END AS commit_count,
       CASE WHEN line_text = '' THEN 'blank' WHEN doc IS NULL THEN 'bad_json' END AS reason
FROM documents
