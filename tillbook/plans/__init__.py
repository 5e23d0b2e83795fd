"""Pipeline jobs. Each reads its tables, chains operators, commits once and returns a report."""
