-- @include star
SELECT * FROM cmd
