SELECT * FROM view_panels WHERE filter_id IS NOT NULL
