"""Generic DataFrame operators; none of them knows a credit column name."""
