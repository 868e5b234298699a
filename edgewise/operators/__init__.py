"""DataFrame operators: degrees, graph steps, components, validation and matrix products."""
