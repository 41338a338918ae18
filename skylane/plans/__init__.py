"""Query plans over the stored tables: dashboard panels and reports."""
