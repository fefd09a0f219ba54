"""DataFrame-in, DataFrame-out operators grouped by stage of the cohort workflow."""
