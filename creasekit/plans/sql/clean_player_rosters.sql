-- @include star
SELECT * FROM rosters
