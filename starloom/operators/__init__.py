"""DataFrame -> DataFrame building blocks: relational operators, keyed
merges and sequence keys, and data-quality checks."""
