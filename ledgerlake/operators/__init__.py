"""DataFrame-to-DataFrame operators: KPIs, analytics, conformance, data quality, sketches."""
