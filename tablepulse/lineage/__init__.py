"""Extract and analyze table lineage from the query log, including ad-hoc writes."""
