"""Job plans: the monthly summaries and the reports built on the funnel."""
