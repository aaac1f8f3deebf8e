"""Single-node reference implementations of selected queries in DuckDB SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

FORMATTING_DIGESTS_SQL = r"""
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), ordered AS (
    SELECT *, row_number() OVER in_order AS place, role IS DISTINCT FROM lag(role) OVER in_order AS opens
    FROM filled
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), joined AS (
    SELECT conv_id, count(*) AS n_turns, count(*) FILTER (opens) AS n_messages,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS turn_text,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY place) AS loss_text,
        sum(
            if(opens, length('<turn>' || role || '</turn>'), 0) + length('<text>' || text)
            + len(regexp_extract_all(text, '<\\*(/?turn|text)>'))
        ) AS formatted_chars
    FROM ordered
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(turn_text) AS turns_sha256, length(loss_text) AS loss_chars,
    sha256(loss_text) AS loss_sha256, formatted_chars::BIGINT AS formatted_chars, n_messages
FROM joined
"""
