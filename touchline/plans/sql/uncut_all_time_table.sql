SELECT league, team, rank() OVER (PARTITION BY league ORDER BY points DESC) AS table_rank,
       played, points, goal_diff, (200 * points + played) // (2 * played) / 100 AS pts_per_game
FROM (
    SELECT league, team, count(*) AS played, sum(earned)::BIGINT AS points,
           (sum(scored) - sum(conceded))::BIGINT AS goal_diff
    FROM ${decided_sides}
    GROUP BY ALL
)
WHERE played >= 100
