-- @include star
, c AS (
  SELECT 'match_docs' AS table_name, (SELECT count(*) FROM match_docs) AS rows, NULL::VARCHAR AS parent
  UNION ALL SELECT 'clean_match_details', (SELECT count(*) FROM cmd), 'match_docs'
  UNION ALL SELECT 'clean_player_rosters', (SELECT count(*) FROM rosters), 'match_docs'
  UNION ALL SELECT 'clean_deliveries', (SELECT count(*) FROM deliveries), 'match_docs'
  UNION ALL SELECT 'match_fact', (SELECT count(*) FROM mf), 'clean_match_details'
  UNION ALL SELECT 'delivery_fact', (SELECT count(*) FROM dfact), 'clean_deliveries'
)
SELECT c.table_name, c.rows, c.parent, p.rows AS parent_rows, c.rows - p.rows AS difference
FROM c LEFT JOIN c p ON p.table_name = c.parent
