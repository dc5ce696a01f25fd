"""Table maintenance: history tracking, late-arriving data, erasure and downstream exports."""
