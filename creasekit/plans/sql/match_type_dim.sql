-- @include star
SELECT * FROM d_type
