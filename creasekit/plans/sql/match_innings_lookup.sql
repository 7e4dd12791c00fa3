-- @include star
SELECT n.match_number, CAST(i.ipos AS INTEGER) AS innings_no, i.inn.team AS team,
       CAST(coalesce(len(i.inn.overs), 0) AS INTEGER) AS overs,
       CAST(coalesce(list_sum([coalesce(len(o.deliveries), 0) FOR o IN i.inn.overs]), 0) AS INTEGER) AS deliveries
FROM numbered n, unnest(n.innings) WITH ORDINALITY AS i(inn, ipos)
WHERE n.match_number = 1
