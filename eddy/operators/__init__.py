"""DataFrame -> DataFrame operators.  Each works on batch DataFrames; the ones
that Structured Streaming supports natively also accept streaming DataFrames."""
