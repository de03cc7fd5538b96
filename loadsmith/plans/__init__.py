"""Composite jobs: feed loads and reports, customer enrichment, SQL check suites."""
