"""Multi-step plans: the SQL KPI family, loads into the stored tables, and reports."""
