SELECT source, make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS messages,
       count(*) - count(value) AS null_messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM messages GROUP BY ALL
