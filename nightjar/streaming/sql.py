"""Reference SQL (DuckDB) for the final state of the streaming counters: the batch rule over all rows."""

STREAM_ACTIVITY_LIKE_COUNTS_SQL = """
SELECT a.id, CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT l.id) FROM activity_like l
                                            WHERE l.activity_id = a.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt
FROM activity a
"""

STREAM_ACTIVITY_REPLY_COUNTS_SQL = """
SELECT a.id, CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT r.id) FROM reply r
                                            WHERE r.activity_id = a.id AND r.del_yn = 'N') ELSE 0 END AS reply_cnt
FROM activity a
"""

STREAM_CONTENT_LIKE_COUNTS_SQL = """
SELECT c.id, CASE WHEN c.del_yn = 'N' THEN (SELECT count(DISTINCT l.uid) FROM content_like l
                                            WHERE l.content_id = c.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt
FROM contents c
"""

STREAM_USER_ACTIVITY_COUNTS_SQL = """
SELECT u.uid, CASE WHEN u.del_yn = 'N' THEN (SELECT count(DISTINCT a.id) FROM activity a
                                             WHERE a.uid = u.uid AND a.del_yn = 'N') ELSE 0 END AS activity_num
FROM users u
"""

STREAM_FOLLOW_COUNTS_SQL = """
SELECT u.uid,
       (SELECT count(DISTINCT f.following_uid) FROM follow f WHERE f.uid = u.uid AND f.del_yn = 'N') AS following_num,
       (SELECT count(DISTINCT f.uid) FROM follow f WHERE f.following_uid = u.uid AND f.del_yn = 'N') AS follower_num
FROM users u
"""
