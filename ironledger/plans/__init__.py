"""Query plans: analytics views, dashboard reads, quality reports, load pipelines."""
