"""The BI model, its measures, and the datasets behind the dashboard pages."""
