"""Jobs: reports, checks, normalisation, loading and feed processing."""
