-- Shared prefix: distinct plays of existing songs by consumers.
WITH plays AS (
  SELECT DISTINCT s.id, s.stream_time, s.songs_id, s.consumers_users_id, s.received_at
  FROM streams s
  WHERE s.songs_id IN (SELECT id FROM songs)
    AND s.consumers_users_id IN (SELECT id FROM users WHERE consumer IS NOT NULL)
)
