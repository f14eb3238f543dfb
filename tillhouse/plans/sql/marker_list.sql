-- The markers as one list, for testing many columns at once.
SELECT list(marker) AS markers FROM missing_markers
