"""Film shares, screening detail, and the jobs that load and replicate them."""
