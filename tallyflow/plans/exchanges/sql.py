"""DuckDB reference queries for the exchange jobs."""

# Recursively match binding patterns to routing keys; the "*_done" columns count the words consumed.
_MATCHES = """RECURSIVE
bindings AS (SELECT DISTINCT * FROM queue_bindings),
walk AS (
    SELECT b.*, routing_key,
           CASE WHEN binding_key = '' THEN [] ELSE string_split(binding_key, '.') END AS pattern,
           CASE WHEN routing_key = '' THEN [] ELSE string_split(routing_key, '.') END AS words,
           0 AS pattern_done, 0 AS words_done
    FROM bindings b JOIN (SELECT DISTINCT exchange_name, routing_key FROM exchange_messages)
        USING (exchange_name)
    UNION
    SELECT walk.* REPLACE (
        pattern_done + in_pattern AS pattern_done, words_done + in_words AS words_done
    )
    FROM walk JOIN (VALUES (1, 1), (1, 0), (0, 1)) steps(in_pattern, in_words)
        ON CASE WHEN in_pattern = in_words
                THEN pattern[pattern_done + 1] IN ('*', words[words_done + 1])
                ELSE pattern[pattern_done + 1] = '#' END
    WHERE words_done + in_words <= len(words)
),
matches AS (
    SELECT DISTINCT exchange_name, exchange_kind, binding_key, queue_name, routing_key FROM walk
    WHERE exchange_kind = 'fanout'
       OR exchange_kind = 'topic' AND pattern_done = len(pattern) AND words_done = len(words)
)"""

EXCHANGE_DELIVERY_SQL = f"""
WITH {_MATCHES}
SELECT queue_name, message_id, routing_key, body
FROM exchange_messages
JOIN (SELECT DISTINCT exchange_name, routing_key, queue_name FROM matches)
    USING (exchange_name, routing_key)
"""

UNROUTABLE_MESSAGES_SQL = f"""
WITH {_MATCHES}
SELECT exchange_name, routing_key,
       CASE WHEN exchange_name IN (SELECT exchange_name FROM bindings) THEN 'no_match'
            ELSE 'no_bindings' END AS reason,
       count(DISTINCT message_id) AS n_messages,
       min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM exchange_messages ANTI JOIN matches USING (exchange_name, routing_key)
GROUP BY exchange_name, routing_key
"""

BINDING_USAGE_SQL = f"""
WITH {_MATCHES},
hits AS (
    SELECT matches.*, strlen(body) AS size,
           count(*) OVER (PARTITION BY message_id, queue_name) AS ways
    FROM (SELECT DISTINCT * FROM exchange_messages) JOIN matches USING (exchange_name, routing_key)
)
SELECT exchange_name, exchange_kind, binding_key, queue_name, count(size) AS n_matched,
       coalesce(sum(size), 0)::BIGINT AS n_bytes, count(*) FILTER (ways = 1) AS n_alone
FROM bindings LEFT JOIN hits USING (exchange_name, exchange_kind, binding_key, queue_name)
GROUP BY ALL
"""
