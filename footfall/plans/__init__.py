"""Products built from the operators, with plain-SQL restatements in the *_sql modules."""
