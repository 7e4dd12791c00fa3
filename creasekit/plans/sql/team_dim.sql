-- @include star
SELECT * FROM d_team
