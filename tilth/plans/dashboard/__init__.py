"""Dashboard datasets: selectors, KPIs, charts and maps."""
