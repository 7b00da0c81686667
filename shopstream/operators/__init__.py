"""DataFrame -> DataFrame operators.  Each works on a table and on a stream alike."""
