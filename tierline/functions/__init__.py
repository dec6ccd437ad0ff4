"""Column-level rules shared by every job: code lists, text cleaning, date
parsing and derived attributes.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
