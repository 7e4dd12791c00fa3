-- @include star
SELECT * FROM d_player
