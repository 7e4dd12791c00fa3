-- @include star
SELECT * FROM d_referee
