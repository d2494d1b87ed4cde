-- The terms that the statements of all queries share.
WITH
export AS (
    SELECT snapshot_date, fetched_at,
           row_number() OVER (ORDER BY snapshot_date, fetched_at) AS export_no,
           fetched_at = min(fetched_at) OVER (PARTITION BY snapshot_date) AS is_first,
           fetched_at = max(fetched_at) OVER (PARTITION BY snapshot_date) AS is_final,
           row_number() OVER (ORDER BY snapshot_date DESC, fetched_at DESC) = 1 AS is_newest
    FROM (SELECT DISTINCT snapshot_date, fetched_at FROM screenings)
),
clock AS (
    SELECT max(snapshot_date) AS today,
           max(snapshot_date) FILTER (snapshot_date < (SELECT max(snapshot_date) FROM export)) AS yesterday
    FROM export
),
venue AS (
    SELECT * FROM venues AS v
    WHERE NOT EXISTS (FROM venues AS later WHERE later.pos_cinema = v.pos_cinema AND later.venue_id > v.venue_id)
),
-- The tag in a title's full-width brackets, and the projection formats that it stands for.
format_tag(tag, format) AS (
    VALUES ('数字', '数字2D'), ('数字3D', '数字3D'), ('数字IMAX', 'IMAX2D'), ('数字IMAX3D', 'IMAX3D'),
           ('CINITY', 'CINITY2D,CINITY3D'), ('杜比视界', '杜比视界2D,杜比视界3D'), ('中国巨幕', '中国巨幕2D,中国巨幕3D')
),
-- The soundtrack languages and dialects that a feature list may name.
soundtrack(language) AS (
    SELECT unnest(string_split(
        '国语 英语 日语 韩语 俄语 法语 德语 粤语 泰语 西班牙语 印度语 阿拉伯语 保加利亚语 波兰语 丹麦语 荷兰语 '
        || '罗马尼亚语 蒙古语 闽南语 葡萄牙语 瑞典语 土耳其语 维吾尔语 意大利语 越南语 武汉话 四川方言 河南方言 '
        || '湖北方言 湖南方言 陕西方言 泰米尔语', ' '
    ))
),

-- The raw daily files.
csv_line AS (
    SELECT file_path, line_no, line,
           try_strptime(regexp_extract(file_path, '(^|/)SessionRevenue_(\d{8})\.csv$', 2), '%Y%m%d')::DATE
               AS snapshot_date,
           CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^,"]*),)+') THEN [
               nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] END AS fields
    FROM (
        SELECT *, CASE WHEN line_no = 1 AND line[1] = chr(65279) THEN line[2:] ELSE line END || ',' AS body
        FROM feed_lines
    )
),
csv_header AS (
    SELECT file_path, fields AS names FROM csv_line
    WHERE line_no = 1 AND list_bool_and([
        len([n FOR n IN fields IF n = h]) = 1
        FOR h IN ['影院', '影厅', '影片', '场次时间', '场次状态', '人数', '总座位数', '票房', '上座率', '场次特征', '数据获取时间', '是否最新']
    ])
),
csv_text AS (
    SELECT file_path, line_no, line, snapshot_date, names IS NOT NULL AS good_header,
           coalesce(len(fields) = len(names), false) AS right_width,
           fields[list_position(names, '影院')] AS pos_cinema, fields[list_position(names, '影厅')] AS hall,
           fields[list_position(names, '影片')] AS film_raw, fields[list_position(names, '场次时间')] AS session_ts,
           fields[list_position(names, '场次状态')] AS session_status, fields[list_position(names, '人数')] AS people,
           fields[list_position(names, '总座位数')] AS seats, fields[list_position(names, '票房')] AS bo,
           fields[list_position(names, '上座率')] AS feed_occupancy, fields[list_position(names, '场次特征')] AS film_feature,
           fields[list_position(names, '数据获取时间')] AS fetched_at, fields[list_position(names, '是否最新')] AS is_latest
    FROM csv_line LEFT JOIN csv_header USING (file_path)
),
csv_verdict AS (
    SELECT *, CASE
        WHEN line_no <= 1 THEN 'header'
        WHEN NOT good_header THEN 'bad_header'
        WHEN NOT right_width THEN 'wrong_width'
        WHEN NOT list_bool_and([
            coalesce(strftime(try_strptime(t, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = t, false)
            FOR t IN [session_ts, fetched_at]
        ]) THEN 'bad_time'
        WHEN NOT regexp_full_match(people, '-?\d{1,15}') OR NOT regexp_full_match(seats, '-?\d{1,15}')
            OR NOT regexp_full_match(bo, '-?\d{1,15}(\.\d{1,2})?') THEN 'bad_number'
        ELSE 'good'
    END AS verdict
    FROM csv_text
),
csv_screening AS (
    SELECT file_path, line_no, snapshot_date, pos_cinema, hall, film_raw,
           try_cast(session_ts AS TIMESTAMP) AS session_ts,
           CASE session_status WHEN '开启' THEN 'open' WHEN '已计划' THEN 'planned' WHEN '已批准' THEN 'approved'
                ELSE session_status END AS session_status,
           try_cast(people AS BIGINT) AS people, try_cast(seats AS BIGINT) AS seats,
           try_cast(bo AS DECIMAL(18, 2)) AS bo,
           feed_occupancy, film_feature, try_cast(fetched_at AS TIMESTAMP) AS fetched_at, is_latest
    FROM csv_verdict WHERE verdict = 'good' AND snapshot_date IS NOT NULL
),

-- Screenings, with all that is known about their export, title and venue.
title AS (
    SELECT film_raw, cleaned, coalesce(a.film, cleaned) AS film, format,
           EXISTS (FROM watchlist AS w WHERE w.film = coalesce(a.film, cleaned)) AS watchlisted
    FROM (
        SELECT film_raw, regexp_replace(film_raw, '（.*?）|\(.*?\)|[\x09-\x0D\p{Z}]', '', 'g') AS cleaned
        FROM (SELECT DISTINCT film_raw FROM screenings)
    )
    LEFT JOIN title_aliases AS a ON variant = cleaned
    LEFT JOIN format_tag ON tag = regexp_extract(film_raw, '（(.*?)）', 1)
),
screening AS NOT MATERIALIZED (
    SELECT s.*, (session_ts - INTERVAL 6 HOUR)::DATE AS op_date, session_ts::DATE AS calendar_date,
           coalesce(session_status IN ('open', 'planned', 'approved'), false) AS active,
           hour(session_ts) BETWEEN 7 AND 22 AS in_hours,
           export_no, is_first, is_final, is_newest,
           (SELECT today FROM clock) AS today, (SELECT yesterday FROM clock) AS yesterday,
           film, format, coalesce(watchlisted, false) AS watchlisted,
           venue_id, cinema_code, film_center, city, cinema, coalesce(op_status = 1, false) AS operating
    FROM screenings AS s
    JOIN export USING (snapshot_date, fetched_at)
    LEFT JOIN title USING (film_raw)
    LEFT JOIN venue USING (pos_cinema)
),
day_source AS (
    SELECT day, (SELECT max(export_no) FROM export WHERE snapshot_date <= day) AS export_no
    FROM (SELECT DISTINCT unnest([session_ts::DATE, session_ts::DATE - 1]) AS day FROM screenings)
),
current_row AS NOT MATERIALIZED (
    SELECT s.* FROM screening AS s JOIN day_source ON day = op_date AND day_source.export_no = s.export_no
),
reported AS NOT MATERIALIZED (FROM current_row WHERE active AND op_date <= today + 21),
past AS NOT MATERIALIZED (FROM current_row WHERE active AND op_date < today),
outcome AS NOT MATERIALIZED (FROM screening WHERE active AND is_final AND op_date = snapshot_date AND op_date < today),
tracked AS NOT MATERIALIZED (
    FROM screening AS s
    WHERE session_status = 'open'
      AND EXISTS (FROM presale_calendar AS c WHERE c.fetch_date = s.snapshot_date AND c.presale_date = s.op_date)
),

-- The areas that a feed cinema is in. Every screening is in the total as well.
area AS (
    SELECT pos_cinema, 'center' AS level, film_center, NULL AS city, NULL AS cinema
    FROM venue WHERE film_center IS NOT NULL
    UNION ALL SELECT pos_cinema, 'city', film_center, city, NULL FROM venue WHERE city IS NOT NULL
    UNION ALL SELECT pos_cinema, 'cinema', film_center, city, cinema FROM venue WHERE cinema IS NOT NULL
),

-- Film shares. Those of advance sales have a fetch_date, and those of the current view have none.
sale AS (
    SELECT NULL::DATE AS fetch_date, op_date, pos_cinema, film, people, seats, bo FROM reported
    UNION ALL SELECT snapshot_date, op_date, pos_cinema, film, people, seats, bo FROM tracked WHERE is_final
),
film_sum AS (
    SELECT level, film_center, city, cinema, fetch_date, op_date, film, count(*) AS session,
           coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
           coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
    FROM (
        FROM sale JOIN area USING (pos_cinema)
        UNION ALL BY NAME SELECT *, 'total' AS level FROM sale WHERE film IS NOT NULL
    )
    GROUP BY ALL
),
film_percent AS (
    SELECT *,
           round_even(coalesce(session / nullif(sum(session) OVER w, 0), 0) * 100 * 100, 0) / 100 AS session_percent,
           round_even(coalesce(people / nullif(sum(people) OVER w, 0), 0) * 100 * 100, 0) / 100 AS people_percent,
           round_even(coalesce(seats / nullif(sum(seats) OVER w, 0), 0) * 100 * 100, 0) / 100 AS seats_percent,
           round_even(coalesce(bo / nullif(sum(bo) OVER w, 0), 0) * 100 * 100, 0) / 100 AS bo_percent
    FROM film_sum
    WINDOW w AS (PARTITION BY level, film_center, city, cinema, fetch_date, op_date)
),
film_share AS (
    SELECT level, fetch_date, op_date, film_center, city, cinema, film,
           session, session_percent, people, people_percent, seats, seats_percent, bo, bo_percent,
           round_even(coalesce(bo_percent / nullif(session_percent, 0), 0) * 100, 0) / 100 AS supply_demand_ratio,
           round_even(coalesce(people_percent / nullif(seats_percent, 0), 0) * 100, 0) / 100 AS arrange_film_effect,
           round_even(coalesce(bo_percent / nullif(seats_percent, 0), 0) * 100, 0) / 100 AS arrange_film_benefit,
           round_even(coalesce(people / nullif(seats, 0), 0) * 100 * 100, 0) / 100 AS occupancy,
           round_even(people / session * 100, 0) / 100 AS people_per_session,
           round_even(coalesce(bo / nullif(people, 0), 0) * 100, 0) / 100 AS avg_price
    FROM film_percent WHERE film IS NOT NULL
),
cinema_report AS (
    SELECT op_date, film_center, city, cinema, film, count(*) AS session,
           coalesce(sum(people), 0)::BIGINT AS people, coalesce(sum(seats), 0)::BIGINT AS seats,
           coalesce(sum(bo), 0)::DECIMAL(28, 2) AS bo
    FROM reported WHERE cinema IS NOT NULL AND film IS NOT NULL GROUP BY ALL
),

-- The ticket feed and who competes with whom.
good_pull AS (SELECT DISTINCT account_id, pulled_at FROM price_pages WHERE page_no = 0 AND status = 1),
pulled_show AS (
    SELECT *, CASE WHEN strftime(try_strptime(showtime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = showtime
                   THEN try_cast(showtime AS TIMESTAMP) END AS show_ts
    FROM (
        SELECT account_id, pulled_at, page_no, entry.*
        FROM (
            SELECT account_id, pulled_at, page_no, unnest(data) AS entry
            FROM price_pages JOIN good_pull USING (account_id, pulled_at) WHERE status = 1
        )
        WHERE entry IS NOT NULL
    )
),
listed_show AS (
    SELECT DISTINCT * EXCLUDE (account_id, pulled_at, page_no), show_ts::DATE AS show_date
    FROM pulled_show AS s
    WHERE pulled_at = (SELECT max(pulled_at) FROM good_pull AS g WHERE g.account_id = s.account_id)
      AND show_ts::DATE BETWEEN pulled_at::DATE AND pulled_at::DATE + 14
),
competitor AS (
    SELECT coalesce(member_code, own_code) AS own_code, coalesce(member_name, own_name) AS own_name,
           compete_cinema_code, compete_cinema_name
    FROM competitors LEFT JOIN venue_groups ON own_code = group_code
    WHERE compete_cinema_code IS NOT NULL
),
edge AS (
    SELECT cinema_code AS own_code, cinema AS own_name, cinema_code AS compete_cinema_code,
           cinema AS compete_cinema_name, 'own' AS compete_relation, city, film_center
    FROM venue WHERE op_status = 1 AND cinema_code IS NOT NULL
    UNION
    SELECT own_code, own_name, compete_cinema_code, compete_cinema_name, 'rival', city, film_center
    FROM venue JOIN competitor ON own_code = cinema_code WHERE op_status = 1
),
set_member AS (SELECT DISTINCT own_code, compete_cinema_code AS cinema_code FROM edge)
