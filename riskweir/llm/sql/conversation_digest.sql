WITH turns AS (
    SELECT conv_id, turn, role, coalesce(text, '') AS said, concat(role, chr(10), text) AS line FROM conversations
), joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(line || chr(10), '' ORDER BY turn NULLS LAST, md5(line)) AS lines,
        string_agg(if(role = 'assistant', said, ''), '' ORDER BY turn NULLS LAST, md5(line)) AS targets
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(targets) AS loss_chars, sha256(targets) AS loss_sha256
FROM joined
