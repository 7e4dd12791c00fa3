-- @include star
SELECT * FROM d_playoff
