"""Load jobs that store the warehouse layers: bronze, silver and gold refreshes."""
