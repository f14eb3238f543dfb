"""Sales reports that supplement the dashboard, built on ``tillhouse.plans.sales`` weighted lines."""
