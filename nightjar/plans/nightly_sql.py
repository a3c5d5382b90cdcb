"""Reference SQL (DuckDB) for the whole-night tables, written independently of the Spark plans.

The run date is the night of the landed feed (date of the latest fetch); the sync runs at 02:30.
"""

_RUN_DATE = "(SELECT CAST(max(fetched_at) AS DATE) FROM feed_pages)"
from nightjar.operators.feed import LOAD_PRODUCTS_SQL

_RUN_TS = "(SELECT CAST(CAST(max(fetched_at) AS DATE) AS TIMESTAMP) + INTERVAL 150 MINUTE FROM feed_pages)"

_USER_NEW = f"""
SELECT u.uid, u.nickname, u.del_yn,
       CASE WHEN u.continue_num > 0 AND u.uid IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM activity a WHERE a.uid = u.uid AND CAST(a.reg_dt AS DATE) = {_RUN_DATE} - INTERVAL 1 DAY)
            THEN 0 ELSE u.continue_num END AS continue_num,
       CASE WHEN u.del_yn = 'N' THEN (SELECT count(DISTINCT a.id) FROM activity a WHERE a.uid = u.uid AND a.del_yn = 'N')
            ELSE 0 END AS activity_num,
       (SELECT count(DISTINCT f.following_uid) FROM follow f WHERE f.uid = u.uid AND f.del_yn = 'N') AS following_num,
       (SELECT count(DISTINCT f.uid) FROM follow f WHERE f.following_uid = u.uid AND f.del_yn = 'N') AS follower_num,
       u.reg_dt,
       u.continue_num AS old_continue_num, u.activity_num AS old_activity_num,
       u.following_num AS old_following_num, u.follower_num AS old_follower_num
FROM users u
"""

NIGHTLY_USERS_SQL = f"""
SELECT uid, nickname, del_yn, continue_num, activity_num, following_num, follower_num, reg_dt FROM ({_USER_NEW})
"""

_ACTIVITY_NEW = """
SELECT a.id, a.uid, a.reg_dt, a.del_yn,
       CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT l.id) FROM activity_like l
                                      WHERE l.activity_id = a.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt,
       CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT r.id) FROM reply r
                                      WHERE r.activity_id = a.id AND r.del_yn = 'N') ELSE 0 END AS reply_cnt,
       a.like_cnt AS old_like_cnt, a.reply_cnt AS old_reply_cnt
FROM activity a
"""

NIGHTLY_ACTIVITY_SQL = f"SELECT id, uid, reg_dt, del_yn, like_cnt, reply_cnt FROM ({_ACTIVITY_NEW})"

NIGHTLY_CHANGE_REPORT_SQL = f"""
WITH u AS ({_USER_NEW}), a AS ({_ACTIVITY_NEW}),
c AS (SELECT c.like_cnt AS old_like_cnt,
             CASE WHEN c.del_yn = 'N' THEN (SELECT count(DISTINCT l.uid) FROM content_like l
                                            WHERE l.content_id = c.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt
      FROM contents c),
g AS (SELECT sale_yn AS old_sale_yn,
             CASE WHEN goods_code IS NOT NULL AND goods_code NOT IN (SELECT goodsCode FROM products) THEN 'N' ELSE sale_yn END AS sale_yn
      FROM goods)
SELECT 'users' AS table_name, 'continue_num' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE continue_num IS DISTINCT FROM old_continue_num) AS n_changed FROM u
UNION ALL SELECT 'users', 'activity_num', count(*), count(*) FILTER (WHERE activity_num IS DISTINCT FROM old_activity_num) FROM u
UNION ALL SELECT 'users', 'following_num', count(*), count(*) FILTER (WHERE following_num IS DISTINCT FROM old_following_num) FROM u
UNION ALL SELECT 'users', 'follower_num', count(*), count(*) FILTER (WHERE follower_num IS DISTINCT FROM old_follower_num) FROM u
UNION ALL SELECT 'activity', 'like_cnt', count(*), count(*) FILTER (WHERE like_cnt IS DISTINCT FROM old_like_cnt) FROM a
UNION ALL SELECT 'activity', 'reply_cnt', count(*), count(*) FILTER (WHERE reply_cnt IS DISTINCT FROM old_reply_cnt) FROM a
UNION ALL SELECT 'contents', 'like_cnt', count(*), count(*) FILTER (WHERE like_cnt IS DISTINCT FROM old_like_cnt) FROM c
UNION ALL SELECT 'goods', 'sale_yn', count(*), count(*) FILTER (WHERE sale_yn IS DISTINCT FROM old_sale_yn) FROM g
UNION ALL SELECT 'goods', 'inserted', (SELECT count(*) FROM goods),
                 (SELECT count(*) FROM products WHERE goodsCode NOT IN (SELECT goods_code FROM goods))
"""

NIGHTLY_GOODS_SQL = f"""
WITH snap AS ({LOAD_PRODUCTS_SQL}),
ready AS (SELECT count(*) > 0 AS ok FROM snap)
SELECT goods_code, goods_name, goods_img_s, goods_img_b, limit_day, sale_price, discount_price, content,
       brand_name, brand_icon_img, discount_rate,
       CASE WHEN (SELECT ok FROM ready) AND goods_code IS NOT NULL AND goods_code NOT IN (SELECT goodsCode FROM snap) THEN 'N' ELSE sale_yn END AS sale_yn,
       del_yn, reg_dt, mod_dt, del_dt, buy_cnt, order_num, category_id
FROM goods
UNION ALL
SELECT goodsCode, goodsName, goodsImgS, goodsImgB, limitDay, salePrice, discountPrice, content, brandName,
       brandIconImg, discountRate, 'N', 'N', {_RUN_TS}, {_RUN_TS}, CAST(NULL AS TIMESTAMP),
       CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
FROM snap WHERE (SELECT ok FROM ready) AND goodsCode NOT IN (SELECT goods_code FROM goods)
"""
