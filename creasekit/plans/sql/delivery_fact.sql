-- @include star
SELECT * FROM dfact
