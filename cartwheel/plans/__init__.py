"""Jobs built from the operators: feed loads and current-table rebuilds."""
