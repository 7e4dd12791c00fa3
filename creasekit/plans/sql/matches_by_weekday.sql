-- @include star
SELECT s.season, strftime(d.full_dt, '%a') AS dayofweekname, isodow(d.full_dt) >= 6 AS isweekend,
       count(*) AS matches
FROM mf JOIN d_date d ON d.date_id = mf.date_id JOIN d_season s ON s.season_id = mf.season_id
GROUP BY ALL
