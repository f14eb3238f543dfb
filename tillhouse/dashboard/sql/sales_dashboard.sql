SELECT panel, label, value FROM view_panels WHERE filter_id IS NULL
