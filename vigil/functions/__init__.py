"""Column builders shared by the operators: filters, checksums, rule configs."""
