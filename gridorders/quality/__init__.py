"""Data quality audits that show how source data affects the reports before it reaches dashboards."""
