"""Storage for job results: report directories, updatable tables and scratch space."""
