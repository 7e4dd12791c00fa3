-- @include star
SELECT * FROM d_tv
