"""The warehouse's jobs as DataFrame plans: silver cleaning, gold modelling, analyses, reports,
dashboard datasets and quality checks. Each module also holds reference SQL for its queries, used
by the test suite to cross-check results with an independent SQL engine over the same extracts."""
