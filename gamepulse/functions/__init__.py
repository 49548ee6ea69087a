"""Column expressions shared by the operators, and the HTML table reader."""
