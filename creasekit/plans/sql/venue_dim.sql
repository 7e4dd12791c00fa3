-- @include star
SELECT venue_id, venue_name, city, NULL::VARCHAR AS state, NULL::VARCHAR AS country,
       NULL::VARCHAR AS continent, NULL::VARCHAR AS end_names, NULL::BIGINT AS capacity,
       NULL::VARCHAR AS pitch, NULL::BOOLEAN AS flood_light, NULL::DATE AS established_dt,
       NULL::VARCHAR AS playing_area, NULL::VARCHAR AS other_sports, NULL::VARCHAR AS curator,
       NULL::DECIMAL(10,6) AS latitude, NULL::DECIMAL(10,6) AS longitude
FROM d_venue
