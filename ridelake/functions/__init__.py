"""Column expressions: name folds and date parsing."""
