"""DataFrame operators: parse and name records, look up dimensions, number rows."""
