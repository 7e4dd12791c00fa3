-- @include star
SELECT * FROM mf
