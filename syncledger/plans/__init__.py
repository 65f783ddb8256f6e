"""Reports, insights, quality checks, approximate forms, models and the jobs that run them."""
