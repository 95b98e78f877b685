WITH messages AS (
    SELECT DISTINCT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS record
    FROM dimension_feed
)
SELECT *,
       if(regexp_full_match(record ->> 'created_at', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
          try_cast(record ->> 'created_at' AS TIMESTAMP), NULL) AS created_at,
       CASE lower(record ->> 'is_active') WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active
FROM messages
