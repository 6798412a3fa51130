-- One step per game, carrying the ratings of all of the league's teams as a list.
WITH RECURSIVE seats AS (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY team_id) AS seat
    FROM (SELECT league_id, w_team_id AS team_id FROM season_games
          UNION SELECT league_id, l_team_id FROM season_games)),
fixtures AS MATERIALIZED (
    SELECT g.*, w.seat AS w_seat, l.seat AS l_seat, row_number() OVER play AS game_no,
           CASE WHEN lag(season) OVER play < season THEN 0.75 ELSE 1 END::DOUBLE AS kept,
           CASE w_loc WHEN 'H' THEN 100 WHEN 'A' THEN -100 ELSE 0 END AS bonus
    FROM season_games g
    JOIN seats w ON w.league_id = g.league_id AND w.team_id = g.w_team_id
    JOIN seats l ON l.league_id = g.league_id AND l.team_id = g.l_team_id
    WINDOW play AS (PARTITION BY g.league_id ORDER BY season, day_num, game_id)),
steps AS (
    SELECT league_id, 0::BIGINT AS game_no, 0::DOUBLE AS w_rating, 0::DOUBLE AS l_rating,
           0::DOUBLE AS expected, list(1500::DOUBLE) AS ratings
    FROM seats GROUP BY league_id
    UNION ALL
    SELECT league_id, game_no, w, l, e,
           list_transform(before, lambda r, i:
               r + 32 * (1 - e) * ((i = w_seat)::INT - (i = l_seat)::INT))
    FROM (SELECT *, before[w_seat] AS w, before[l_seat] AS l,
                 1 / (1 + pow(10, (l - w - bonus) / 400)) AS e
          FROM (SELECT f.*,
                       list_transform(s.ratings, lambda r: kept * r + (1 - kept) * 1500) AS before
                FROM steps s
                JOIN fixtures f ON f.league_id = s.league_id AND f.game_no = s.game_no + 1)))
SELECT * FROM fixtures JOIN steps USING (league_id, game_no)
