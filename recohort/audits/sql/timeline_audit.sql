-- uses: return_timeline
WITH followed AS (
    SELECT *, coalesce((
               SELECT min(later.install_time) FROM return_timeline later
               WHERE later.app_short IS NOT DISTINCT FROM t.app_short
                 AND later.user_id IS NOT DISTINCT FROM t.user_id
                 AND later.install_time > t.install_time
           ), TIMESTAMP '2023-12-01') AS next_start,
           if(install_time IS NULL, NULL, switch_date) AS timed_end
    FROM return_timeline t
)
SELECT app_short, reinstall_type,
       count(*) AS episodes,
       count(*) - count(install_time) AS untimed,
       count(*) FILTER (timed_end = TIMESTAMP '2023-12-01') AS open_episodes,
       count(*) FILTER (timed_end = install_time) AS zero_length,
       count(*) FILTER (timed_end < install_time) AS backward,
       count(*) FILTER (timed_end < next_start) AS cut_short,
       CAST(sum(greatest(epoch_us(next_start) - epoch_us(timed_end), 0) // 1000000) AS BIGINT)
           AS uncovered_seconds
FROM followed
GROUP BY ALL
