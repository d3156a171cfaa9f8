"""Column expressions shared by the operators: positions, time, geometry, labels."""
