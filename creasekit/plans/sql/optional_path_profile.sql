SELECT info.season AS season, count(*) AS matches,
  count(*) FILTER (WHERE coalesce(len(info.officials.tv_umpires), 0) = 0) AS no_tv_umpire,
  count(*) FILTER (WHERE info.city IS NULL OR info.city IN ('', 'null')) AS no_city,
  count(*) FILTER (WHERE coalesce(len(info.officials.umpires), 0) < 2) AS one_umpire,
  count(*) FILTER (WHERE coalesce(len(info.officials.match_referees), 0) > 1) AS many_referees,
  count(*) FILTER (WHERE coalesce(list_sum([coalesce(list_sum([coalesce(len(o.deliveries), 0) FOR o IN i.overs]), 0) FOR i IN innings]), 0) = 0) AS no_deliveries,
  count(*) FILTER (WHERE info.outcome.winner IS NULL) AS no_winner
FROM match_docs GROUP BY ALL
