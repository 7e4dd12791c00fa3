-- @include star
SELECT * FROM d_season
