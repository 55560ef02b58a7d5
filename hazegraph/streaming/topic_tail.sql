SELECT msg_offset, country, location, city
FROM topic_snapshots
WHERE msg_offset >= (SELECT min(msg_offset) FROM topic_snapshots
                     WHERE sent_at >= TIMESTAMP '2024-03-12 06:00:00')
