"""Campaign jobs: the operators that turn input tables into panels, features and reports."""
