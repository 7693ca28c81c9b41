"""Declarative dashboards: a definition lists KPIs and charts and can be applied to any table."""
