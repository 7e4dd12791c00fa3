-- @include star
SELECT * FROM d_umpire
