"""The match pipeline: clean layer, star schema, scorecards and reports."""
