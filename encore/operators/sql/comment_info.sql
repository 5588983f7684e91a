SELECT c.id AS comment_id, c.content, c.post_time, u.consumer.display_name AS author_name,
       (SELECT list(r.id ORDER BY r.id) FROM comments r WHERE r.comments_id = c.id) AS reply_ids
FROM comments c LEFT JOIN users u ON u.id = c.consumers_users_id AND u.consumer IS NOT NULL
