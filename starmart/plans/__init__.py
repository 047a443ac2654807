"""The marketplace warehouse: staging, dimensions, facts, history and reports."""
