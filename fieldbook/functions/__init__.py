"""Column expressions shared by the operators: parsing, text layouts, links."""
