"""Reports and behavioural features built from cleaned payments and the gold table."""
