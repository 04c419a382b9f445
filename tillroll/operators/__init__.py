"""DataFrame-to-DataFrame operators of the warehouse: probes, cleaning, star schema, reports."""
