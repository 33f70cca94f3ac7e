"""The queries: dashboard tiles, exploration, star schema, measures, reports, alerts and analyses."""
