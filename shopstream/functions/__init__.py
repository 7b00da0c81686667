"""Column expressions: repeatable draws, window columns, segment rules, strict time parsing."""
