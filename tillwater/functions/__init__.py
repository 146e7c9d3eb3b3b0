"""Column expressions shared by the jobs: parsing, monetary amounts, dates and the risk rule."""
