"""DataFrame operators: cleaning, KPIs, profiling, statistics and lake audits."""
