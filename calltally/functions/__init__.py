"""Column expressions shared by the operators: byte words, integers, address text."""
