"""Table-level operators: staging, fact, dimensions and calendar, KPIs, checks and reports."""
