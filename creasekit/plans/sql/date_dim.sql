-- @include star
SELECT date_id, full_dt, day(full_dt) AS day, month(full_dt) AS month, year(full_dt) AS year,
       quarter(full_dt) AS quarter, isodow(full_dt) AS dayofweek, day(full_dt) AS dayofmonth,
       dayofyear(full_dt) AS dayofyear, strftime(full_dt, '%a') AS dayofweekname,
       isodow(full_dt) >= 6 AS isweekend
FROM d_date
