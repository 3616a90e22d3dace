"""Predictive models built on the query log. Each trains only on data from before its cutoff."""
